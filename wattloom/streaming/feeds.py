"""Incrementally maintained tables over the market feeds, with late data and corrections applied."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    LOAD_FORECASTS,
    MARKET_KEYS,
    MARKET_TIME_KEYS,
    REALTIME_FEEDS,
    REALTIME_LOADS,
    REALTIME_PRICES,
    SOURCE_ORDER,
    ZONE_KEYS,
    ZONE_TIME_KEYS,
)
from wattloom.functions.sql import select_columns
from wattloom.operators.dedup import deduplicate
from wattloom.operators.reshape import align
from wattloom.plans.lines import get_valid_lines, winning_lines
from wattloom.plans.prices import get_zone_prices
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import resolve_output_folder
from wattloom.sources.store import KeyedTable
from wattloom.streaming.journal import (
    maintain_by_affected_days,
    build_journal_stream,
    filter_by_feed,
    with_local_day,
)
from wattloom.streaming.replay import DEFAULT_NUM_BATCHES, replay
from wattloom.streaming.upkeep import TableMaintainer


def maintain_latest_forecast(
    forecasts: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> TableMaintainer:
    """Maintain the latest load forecast per market and hour, with the number of ``versions`` received."""

    def get_latest_forecasts(lines: DataFrame) -> DataFrame:
        deduped_df = deduplicate(
            get_valid_lines(lines, LOAD_FORECASTS, settings),
            MARKET_TIME_KEYS,
            SOURCE_ORDER,
            "last",
        )
        latest_df = with_local_day(
            deduped_df.withColumnRenamed("copies", "versions"), settings
        )
        return select_columns(
            latest_df,
            *MARKET_TIME_KEYS,
            "versions",
            "file_path",
            *LOAD_FORECASTS.columns(settings),
            "day",
        )

    table = KeyedTable(
        forecasts.sparkSession, f"{out_dir}/latest_forecast", MARKET_TIME_KEYS, "day"
    )
    return maintain_by_affected_days(
        build_journal_stream({LOAD_FORECASTS: forecasts}, settings),
        table,
        MARKET_KEYS,
        get_latest_forecasts,
        settings,
    )


def stream_latest_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep the latest load forecast per hour up to date as forecast lines stream in."""
    out_dir = resolve_output_folder(spark, out_dir)
    forecasts = replay(spark, data_dir, LOAD_FORECASTS.table, out_dir, batches)
    return maintain_latest_forecast(forecasts, out_dir, settings).catch_up().drop("day")


def maintain_price_load_join(
    prices: DataFrame, loads: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> TableMaintainer:
    """Maintain a left join of deduplicated real-time prices to deduplicated loads on zone and timestamp.

    A stream-stream join is unsuitable because it emits a row for every pair of versions and never retracts any.
    """

    def join_prices_with_loads(lines: DataFrame) -> DataFrame:
        price_df = get_zone_prices(
            filter_by_feed(lines, REALTIME_PRICES), REALTIME_PRICES, settings
        )
        load_df = winning_lines(
            filter_by_feed(lines, REALTIME_LOADS), REALTIME_LOADS, settings
        )
        joined_df = align(
            price_df,
            [load_df.selectExpr(*ZONE_TIME_KEYS, "load AS load_mw", "true AS matched")],
            ZONE_TIME_KEYS,
        )
        return with_local_day(
            joined_df.withColumnRenamed("realtime", "lbmp").fillna({"matched": False}),
            settings,
        )

    table = KeyedTable(
        prices.sparkSession, f"{out_dir}/prices_with_loads", ZONE_TIME_KEYS, "day"
    )
    stream = build_journal_stream(
        {REALTIME_PRICES: prices, REALTIME_LOADS: loads}, settings
    )
    return maintain_by_affected_days(
        stream, table, ZONE_KEYS, join_prices_with_loads, settings
    )


def stream_price_load_join(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join the price and load streams on zone and timestamp, regardless of which side arrives first."""
    out_dir = resolve_output_folder(spark, out_dir)
    prices, loads = (
        replay(spark, data_dir, feed.table, out_dir, batches) for feed in REALTIME_FEEDS
    )
    return (
        maintain_price_load_join(prices, loads, out_dir, settings)
        .catch_up()
        .drop("day")
    )
