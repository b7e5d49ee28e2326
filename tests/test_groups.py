"""Operators on series packed into weekly batches return the same rows as plain aggregations."""

import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, written_plans
from wattloom.feeds import DAY_AHEAD_PRICES, REALTIME_LOADS, REALTIME_PRICES
from wattloom.functions.sql import aggregate
from wattloom.operators import reshape
from wattloom.operators.changes import compute_changes
from wattloom.operators.dedup import deduplicate
from wattloom.operators.groups import Groups, columns_of
from wattloom.operators.quality import profile_null_runs
from wattloom.operators.reshape import pivot_wide
from wattloom.operators.series import lag_rows
from wattloom.plans.features import Anchors, fill_anchor_nulls
from wattloom.plans.lines import read_feed
from wattloom.plans.prices import get_zone_prices
from wattloom.plans.supervised import GapFilledAnchors
from wattloom.plans.zones import _pad_to_feed_times
from wattloom.session import set_arrow_byte_limit
from wattloom.settings import DEFAULTS
from wattloom.sources import csv_export
from wattloom.sources.files import expand_rows
from wattloom.sources.store import KeyedTable
from wattloom.streaming.price_grid import stream_zone_price_grid


@pytest.fixture(scope="module")
def lines(spark):
    """Unordered rows spanning three weeks around the Unix epoch, with duplicate times and nulls in every column."""
    return spark.range(0, 6000, 1, 2).selectExpr(
        "nullif(id % 3, 0) AS market_id",
        "timestamp_ntz'1969-12-25' + INTERVAL 30 MINUTE * nullif(pmod(hash(id), 1000), 7) AS ts",
        "get(array('A', 'B', 'C'), pmod(hash(id, 1), 4)) AS zone",
        "nullif(id % 5, 0) AS line",
        "if(id % 7 = 0, NULL, double(id)) AS v",
    )


def test_by_week_shuffles_one_row_per_series_week_and_task(lines):
    assert (
        Groups.by_week(
            lines.dropna(subset="ts"), ["market_id", "ts"], "ts"
        ).packs.count()
        == 2 * 3 * 3
    )


@pytest.mark.parametrize("keep", ["first", "last", "none"])
def test_packed_deduplication_matches_unpacked(lines, keep):
    args = (lines, ["market_id", "ts"], ["line"], keep)
    assert_same_rows(deduplicate(*args, time="ts"), deduplicate(*args))


def test_pads_zones_to_market_timestamps_without_full_outer_join(lines):
    keys = ["market_id", "zone", "ts"]
    df = lines.dropna(subset=keys).groupBy(keys).agg({"v": "max"}).toDF(*keys, "v")
    expected_keys = (
        df.select("market_id", "ts")
        .distinct()
        .join(df.select("market_id", "zone").distinct(), "market_id")
    )
    padded = _pad_to_feed_times(df, REALTIME_LOADS, DEFAULTS)
    assert_same_rows(padded, expected_keys.join(df, keys, "left"))
    assert "FullOuter" not in padded._jdf.queryExecution().executedPlan().toString()


def test_packed_pivot_matches_unpacked_and_rejects_duplicate_keys(lines):
    args = (lines, ["market_id", "ts"], "zone", ["A", "B", "ABSENT"], ["v"])
    assert_same_rows(
        pivot_wide(*args, latest_by=["line"], time="ts"),
        pivot_wide(*args, latest_by=["line"]),
    )
    with pytest.raises(Exception, match="more than one row for zone"):
        pivot_wide(*args, time="ts").collect()


def test_get_zone_prices_avoids_sort_aggregate(spark, built_dir):
    prices = get_zone_prices(
        read_feed(spark, built_dir, REALTIME_PRICES, DEFAULTS),
        REALTIME_PRICES,
        DEFAULTS,
    )
    assert "SortAggregate" not in prices._jdf.queryExecution().executedPlan().toString()


def test_groups_disable_arrow_byte_limit_until_large_rows_require_it(spark):
    session = spark.newSession()
    limit_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    df = session.range(3).selectExpr("id", "1D AS v")
    Groups.of([df], ["id"])
    assert session.conf.get(limit_key) == str(2**31 - 1)
    expand_rows(df.selectExpr("binary('a') AS content"), lambda _: [], "id bigint")
    Groups.of([df], ["id"])
    assert session.conf.get(limit_key) == str(64 << 20)
    set_arrow_byte_limit(session, 1000)
    set_arrow_byte_limit(session)
    assert session.conf.get(limit_key) == "1000"


def test_packing_compresses_timestamps_line_numbers_and_file_names(spark):
    df = spark.range(0, 20_000, 1, 1).selectExpr(
        "timestamp_ntz'2017-01-05' + INTERVAL 5 MINUTE * id AS ts",
        "id AS line",
        "concat('file', id div 288) AS path",
    )
    assert (
        Groups.by_week(df, ["ts"], "ts")
        .packs.selectExpr("sum(length(_pack))")
        .first()[0]
        < 10_000
    )


def test_packing_round_trips_extreme_and_null_values(spark):
    values = [
        (0, 2**63 - 1, "a"),
        (0, -(2**63), None),
        (0, 5, ""),
        (1, None, None),
        (1, 7, None),
    ]
    df = spark.createDataFrame(values, "key int, number bigint, text string").coalesce(
        1
    )
    unpacked = Groups.of([df], ["key"]).apply(columns_of, df.schema[1:])
    assert sorted(map(tuple, unpacked.collect()), key=repr) == sorted(values, key=repr)


@pytest.fixture(scope="module")
def steps(spark):
    """Two gap-free hourly series spanning a few weeks, with some null values."""
    return spark.range(0, 2000, 1, 2).selectExpr(
        "id % 2 AS market_id",
        "timestamp_ntz'2017-01-01' + INTERVAL 1 HOUR * (id div 2) AS ts",
        "id div 2 AS position",
        "double(id) AS label",
        "if(id % 7 = 0, NULL, double(id)) AS v",
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packed_changes_match_join_based_diff_and_apply_correctly(
    spark, steps, tmp_path
):
    keys = ["market_id", "ts"]
    value_expr = "if(position % 11 = 0, double('NaN'), v)"
    updated_expr = (
        f"CASE position % 9 WHEN 0 THEN NULL WHEN 1 THEN 1D ELSE {value_expr} END AS v"
    )
    old = steps.filter("position < 800").selectExpr(
        *keys, f"{value_expr} AS v", "'old' AS origin"
    )
    new = steps.filter("position > 200 AND position % 5 > 0").selectExpr(
        *keys, updated_expr, "'new' AS origin"
    )
    changes = compute_changes(new, old, keys, ["origin"], time="ts")
    join_changes = compute_changes(new, old, keys, ["origin"])
    assert_same_rows(*(df.replace(float("nan"), -1) for df in (changes, join_changes)))
    table = KeyedTable(spark, str(tmp_path / "table"), keys, along="ts")
    table.append(old)
    table.append(changes)
    assert_same_rows(
        *(df.drop("origin").replace(float("nan"), -1) for df in (table.read(), new))
    )
    assert "Join" not in get_executed_plan(
        changes
    ) and "SortAggregate" not in get_executed_plan(table.read())


def test_streaming_price_grid_avoids_full_outer_join_and_sort_aggregate(
    spark, built_dir
):
    with written_plans() as plans:
        grid = stream_zone_price_grid(spark, built_dir, batches=2)
    assert (
        plans
        and "FullOuter" not in "".join(plans)
        and "SortAggregate" not in get_executed_plan(grid)
    )


def test_lag_rows_matches_sql_lag_without_window_operator(steps):
    lagged = lag_rows(steps, ["market_id"], ["v"], 24, "position - 500")
    lag_expr = "lag(v, 24) OVER (PARTITION BY market_id ORDER BY ts) AS v"
    assert_same_rows(
        lagged, steps.selectExpr(*steps.columns[:-1], lag_expr).filter("position >= 24")
    )
    assert "Window" not in get_executed_plan(lagged)


def test_first_values_are_aggregated_before_unpivoting(spark, steps):
    bounds = (
        "timestamp_ntz'2017-01-01 07:00' AS span_start",
        "timestamp_ntz'2017-01-09' AS span_end",
    )
    spans = spark.range(2).selectExpr("id AS market_id", *bounds)
    with written_plans() as plans:
        first_values = GapFilledAnchors.of(
            Anchors(
                {REALTIME_LOADS: steps.select("market_id", "ts", "v")}, spans, DEFAULTS
            )
        ).firsts
    assert {row.market_id: row.v for row in first_values.collect()} == {0: 16, 1: 15}
    assert plans[0].rindex("Generate") < plans[0].index("min_by")


def test_csv_export_shuffles_packed_rows_and_writes_in_time_order(
    steps, tmp_path, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        csv_export,
        "expand_rows",
        lambda df, *args: plans.append(get_executed_plan(df)) or expand_rows(df, *args),
    )
    csv_export.write_flat_csv(
        steps.sortWithinPartitions(-steps.label),
        str(tmp_path),
        {"position": "place"},
        "ts",
    )
    csv_lines = (tmp_path / "1.csv").read_text().splitlines()
    assert [line.split(",")[1] for line in csv_lines] == [
        "place",
        *map(str, range(1000)),
    ]
    assert "_pack" in plans[0]


def test_profile_null_runs_avoids_explode(steps):
    with_nulls = steps.filter("market_id = 1").selectExpr(
        "market_id", "ts", "nullif(position div 100 % 5, 2) AS v"
    )
    profile = profile_null_runs(with_nulls, ["market_id"], ["v"])
    assert profile.select("row_count", "nulls", "runs", "longest_run").collect() == [
        (1000, 200, 2, 100)
    ]
    assert "Generate" not in get_executed_plan(profile)


def test_hourly_series_is_filled_in_multi_month_chunks(steps, monkeypatch):
    captured, real_apply = [], Groups.apply
    monkeypatch.setattr(
        Groups,
        "apply",
        lambda groups, *args: captured.append(groups) or real_apply(groups, *args),
    )
    hourly = steps.select("market_id", "ts", "v").coalesce(1)
    expected = hourly.selectExpr(
        "market_id",
        "ts",
        "last(v, true) OVER (PARTITION BY market_id ORDER BY ts) AS v",
    )
    assert_same_rows(
        fill_anchor_nulls(hourly, DAY_AHEAD_PRICES, ["market_id"], DEFAULTS), expected
    )
    assert captured[0].packs.count() == 2


def test_pivot_sorts_only_rows_with_duplicate_keys(monkeypatch):
    sizes, in_order = [], reshape.in_order
    monkeypatch.setattr(
        reshape,
        "in_order",
        lambda rows, *order: sizes.append(len(rows)) or in_order(rows, *order),
    )
    table = pa.table(
        {
            "at": [3, 1, 2, 1],
            "zone": ["A"] * 4,
            "line": [0, 9, 2, 3],
            "v": [1.0, 2.0, 3.0, 4.0],
        }
    )
    wide = reshape._pivot_by_time(table, "at", "zone", ["A"], ["v"], ["line"])
    assert wide["v_a"].to_pylist() == [2, 3, 1] and sizes == [2]


def test_week_index_avoids_per_row_calendar_arithmetic(lines):
    weeks = Groups.by_week(lines.select("ts"), ["ts"], "ts")
    expected = lines.selectExpr("bigint(floor(unix_date(date(ts)) / 7)) AS _week", "ts")
    assert_same_rows(weeks.apply(columns_of, [lines.schema["ts"]]), expected)
    assert "1970" not in get_executed_plan(weeks.packs)


def test_decimal_encoding_compresses_doubles_losslessly(spark):
    edge_cases = "array(NULL, double('NaN'), double('-Infinity'), double('-0.0'), 1e308, 4.9e-324, -21474836.48D, 1D / 3)"
    price = "(pmod(hash(id), 20000) - 5000) / 100"
    df = spark.range(0, 8000, 1, 1).selectExpr(
        "0 AS key", f"if(id < 8, get({edge_cases}, int(id)), {price}) AS v"
    )
    groups = Groups.of([df], ["key"])
    assert repr(groups.apply(columns_of, df.schema[1:]).collect()) == repr(df.collect())
    assert groups.packs.selectExpr("sum(length(_pack))").first()[0] < 2.2 * 8000
