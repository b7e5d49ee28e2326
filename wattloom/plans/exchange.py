"""Export consolidated feeds as CSV for other tools, and read those exports back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import DAY_AHEAD_PRICES, LOAD_FORECASTS, MARKET_TIME_KEYS, Feed
from wattloom.functions.names import feature_name_sql
from wattloom.plans.features import (
    FEATURE_STAGE,
    build_aligned_features,
    read_feeds,
    get_value_columns,
)
from wattloom.plans.lines import market_clock, read_feed, build_wide_table
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.csv_export import (
    read_flat_csv,
    read_two_header_csv,
    write_flat_csv,
    write_two_header_csv,
)
from wattloom.sources.scratch import materialize, resolve_output_folder
from wattloom.sources.store import VersionedFolder


def _forecast_headers(settings: Settings) -> dict[str, str]:
    return {
        column: zone for column, (_, zone) in LOAD_FORECASTS.columns(settings).items()
    }


def export_feed_csv(
    table: DataFrame, feed: Feed, out_dir: str, settings: Settings
) -> str:
    """Write a market feed's consolidated table as one CSV per market, and return the export directory."""
    wall_time = market_clock(settings).to_local("ts")
    with VersionedFolder(
        table.sparkSession, f"{out_dir}/csv/{feed.stage}"
    ).writing() as commit:
        if feed == LOAD_FORECASTS:
            write_flat_csv(table, commit.path, _forecast_headers(settings), wall_time)
        else:
            write_two_header_csv(table, commit.path, feed.columns(settings), wall_time)
    return commit.path


def _export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feed: Feed,
    settings: Settings,
) -> str:
    table = materialize(
        build_wide_table(read_feed(spark, data_dir, feed, settings), feed, settings),
        feed.table,
    )
    return export_feed_csv(table, feed, resolve_output_folder(spark, out_dir), settings)


def two_header_csv_exchange(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write day-ahead prices as CSV with measure and zone header rows, and read them back as named series."""
    cells = read_two_header_csv(
        spark, _export(spark, data_dir, out_dir, DAY_AHEAD_PRICES, settings)
    )
    feature_expr = feature_name_sql(DAY_AHEAD_PRICES.prefix, "measure", "zone")
    return cells.selectExpr(
        *MARKET_TIME_KEYS, f"{feature_expr} AS feature", "measure", "zone", "value"
    )


def offset_csv_exchange(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write load forecasts as time-sorted CSV with local UTC offsets, and read them back to the same UTC timestamps."""
    export_dir = _export(spark, data_dir, out_dir, LOAD_FORECASTS, settings)
    return read_flat_csv(
        spark, export_dir, _forecast_headers(settings), with_places=True
    )


def feature_csv_exchange(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the feature table as one CSV per market in UTC, for single-node notebooks, and read it back."""
    table = materialize(
        build_aligned_features(read_feeds(spark, data_dir, settings), settings),
        FEATURE_STAGE,
    )
    headers = {feature: feature for feature in get_value_columns(table)}
    with VersionedFolder(
        spark, f"{resolve_output_folder(spark, out_dir)}/csv/{FEATURE_STAGE}"
    ).writing() as commit:
        write_flat_csv(table, commit.path, headers, wall_time="ts")
    return read_flat_csv(spark, commit.path, headers)
