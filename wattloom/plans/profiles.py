"""Profile missing data and value distributions in the consolidated and aligned tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    MARKET_KEYS,
    MARKET_TIME_KEYS,
    REALTIME_FEEDS,
    REALTIME_PRICES,
    Feed,
    all_features,
)
from wattloom.functions.sql import assign, select_columns
from wattloom.operators.quality import find_missing_step_ranges, count_nulls
from wattloom.operators.statistics import (
    approximate_summary_exprs,
    describe,
    summarize_columns,
)
from wattloom.plans.features import (
    build_aligned_features,
    build_feed_tables,
    read_feeds,
    realtime_null_runs,
)
from wattloom.plans.lines import get_valid_lines, read_feed, build_wide_table
from wattloom.plans.supervised import build_filled_rows
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import materialize


def null_counts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count nulls per feature and market. Only all-null columns still contain nulls after filling."""
    aligned_df = build_aligned_features(read_feeds(spark, data_dir, settings), settings)
    counts = assign(
        count_nulls(aligned_df, MARKET_KEYS, all_features(settings)),
        nulls_after_fill="if(nulls = row_count, row_count, 0)",
        has_nulls="nulls > 0",
    )
    return select_columns(
        counts,
        *MARKET_KEYS,
        "feature",
        "row_count",
        "nulls",
        "nulls_after_fill",
        "has_nulls",
    )


def longest_null_runs(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the longest run of consecutive nulls, in rows, in each real-time series before interpolation."""

    def build_feed_table(feed: Feed) -> DataFrame:
        return materialize(
            build_wide_table(
                read_feed(spark, data_dir, feed, settings), feed, settings
            ),
            feed.table,
        )

    return realtime_null_runs(
        build_feed_tables(spark, REALTIME_FEEDS, build_feed_table).values()
    )


def missing_step_ranges(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the ranges of grid steps with no real-time price row. These steps become nulls after alignment."""
    lines = get_valid_lines(
        read_feed(spark, data_dir, REALTIME_PRICES, settings), REALTIME_PRICES, settings
    )
    return find_missing_step_ranges(
        lines.select(*MARKET_TIME_KEYS).distinct(), MARKET_KEYS, settings.step
    )


def describe_features(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each filled feature per market, with exact quartiles."""
    return describe(
        build_filled_rows(spark, data_dir, settings),
        MARKET_KEYS,
        all_features(settings),
    )


def describe_features_approx(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each filled feature over all markets in one pass, with approximate quartiles."""
    filled_df = build_filled_rows(spark, data_dir, settings)
    return summarize_columns(
        filled_df, [], all_features(settings), approximate_summary_exprs("value")
    )
