import pyarrow.compute as pc

from tests.compare import assert_same_rows, defined
from wattloom.feeds import (
    LOAD_FORECASTS,
    MARKET_TIME_KEYS,
    REALTIME_PRICES,
    ZONE_TIME_KEYS,
)
from wattloom.plans.incremental import (
    IS_CORRECTION,
    apply_corrections,
    merge_forecast_deliveries,
    merge_price_corrections,
)
from wattloom.plans.lines import read_feed
from wattloom.plans.refresh import refresh_feature_table
from wattloom.settings import DEFAULTS
from wattloom.sources.store import KeyedTable


def test_forecast_merge_handles_late_and_replayed_deliveries(
    spark, built_dir, tmp_path
):
    forecasts = read_feed(spark, built_dir, LOAD_FORECASTS, DEFAULTS)
    deliveries = [
        (f"part-{part}", forecasts.filter(f"pmod(hash(file_path), 3) = {part}"))
        for part in (2, 0, 1, 0)
    ]
    table = merge_forecast_deliveries(spark, deliveries, str(tmp_path))
    assert_same_rows(table, defined("latest_forecast_lines", built_dir))
    merges = (
        KeyedTable(spark, str(tmp_path / "reports/forecast_merges"), ["merge"])
        .read()
        .orderBy("merge")
        .collect()
    )
    assert sum(merge.inserted for merge in merges) == table.count()
    assert [merge.replaced > 0 for merge in merges] == [False, True, True, False]
    assert merges[-1].inserted == 0


def test_price_corrections_upsert_latest_records_and_are_idempotent(
    spark, built_dir, tmp_path
):
    actions = merge_price_corrections(spark, built_dir, str(tmp_path))
    assert {row.action for row in actions.collect()} >= {"insert", "stale", "update"}
    table = KeyedTable(
        spark, str(tmp_path / "corrected_realtime_prices"), ZONE_TIME_KEYS
    )
    expected = defined("winning_lines", built_dir).filter(
        pc.field("feed") == "realtime_prices"
    )
    assert_same_rows(table.read(), expected.select(table.read().columns))
    apply_corrections(
        read_feed(spark, built_dir, REALTIME_PRICES, DEFAULTS).filter(IS_CORRECTION),
        table,
        DEFAULTS,
    )
    assert table.last_written().isEmpty()


def test_refresh_writes_only_markets_with_new_rows_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    refreshed = refresh_feature_table(spark, tiny_dir, str(tmp_path)).toArrow()
    table = KeyedTable(
        spark, str(tmp_path / "refreshed_feature_table"), MARKET_TIME_KEYS
    )
    assert not table.read().filter("year(ts) = 2016").isEmpty()
    assert table.last_written().filter("year(ts) = 2016").isEmpty()
    assert not table.last_written().filter("first_delivery = 'before-2018'").isEmpty()
    assert_same_rows(refresh_feature_table(spark, tiny_dir, str(tmp_path)), refreshed)
    assert table.last_written().isEmpty()
