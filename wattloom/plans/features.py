"""Build the feature table by aligning all five feeds on each market's day-ahead time grid."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    ALL_FEEDS,
    DAY_AHEAD_PRICES,
    HOURLY_FEEDS,
    MARKET_KEYS,
    MARKET_TIME_KEYS,
    REALTIME_FEEDS,
    WEATHER,
    Feed,
)
from wattloom.functions.sql import aggregate, assign, literal, quoted
from wattloom.functions.times import floor_time, from_micros, year_start_utc, on_grid
from wattloom.operators.fill import fill, forward, linear
from wattloom.operators.grid import Track, sample_on_grid
from wattloom.operators.quality import profile_null_runs
from wattloom.operators.reshape import union_by_name
from wattloom.operators.series import time_axis
from wattloom.plans.lines import read_feed, build_wide_table
from wattloom.plans.weather import mask_long_outage_series, build_weather_knots
from wattloom.session import run_concurrently
from wattloom.settings import DEFAULTS, WEEK, Settings
from wattloom.sources.scratch import materialize, resolve_output_folder, working_tables
from wattloom.sources.store import StoredTable

FEATURE_STAGE = "feature_table"

TablesByFeed = Mapping[Feed, DataFrame]


def build_feed_tables(
    spark: SparkSession, feeds: Iterable[Feed], build_table: Callable[[Feed], DataFrame]
) -> TablesByFeed:
    """Build one table per feed concurrently."""
    feeds = list(feeds)
    return dict(
        zip(
            feeds,
            run_concurrently(spark, *(partial(build_table, feed) for feed in feeds)),
        )
    )


def read_feeds(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    feeds: Iterable[Feed] = ALL_FEEDS,
) -> TablesByFeed:
    """Read the raw lines of several feeds and validate their schemas."""
    return build_feed_tables(
        spark, feeds, lambda feed: read_feed(spark, data_dir, feed, settings)
    )


def build_consolidated_table(
    lines: DataFrame, feed: Feed, settings: Settings, columns: list[str] | None = None
) -> DataFrame:
    """Build a feed's wide table, optionally limited to ``columns``. Weather includes only interpolation knots."""
    if feed == WEATHER:
        return build_weather_knots(
            mask_long_outage_series(lines, settings), settings, columns
        )
    return build_wide_table(lines, feed, settings, columns)


def get_value_columns(table: DataFrame) -> list[str]:
    """Return a wide table's columns, excluding the market and time keys."""
    return [column for column in table.columns if column not in MARKET_TIME_KEYS]


def _rename_to_feature_names(
    table: DataFrame, feed: Feed, settings: Settings
) -> DataFrame:
    alias_exprs = [
        f"{quoted(c)} AS {quoted(name)}"
        for name, c in feed.features(settings).items()
        if c in table.columns
    ]
    return table.selectExpr(*MARKET_TIME_KEYS, *alias_exprs)


def fill_anchor_nulls(
    table: DataFrame, feed: Feed, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Fill nulls within each series: interpolate real-time feeds and forward-fill hourly feeds."""
    columns = [c for c in table.columns if c not in (*keys, "ts")]
    is_on_grid = on_grid("ts", settings.step)
    axis = time_axis(chunk=feed.chunk_weeks * WEEK)
    if feed in REALTIME_FEEDS:
        return fill(table, keys, columns, linear, axis).filter(is_on_grid)
    if feed in HOURLY_FEEDS:
        masked = assign(
            table,
            **{
                column: f"if({is_on_grid}, {quoted(column)}, NULL)"
                for column in columns
            },
        )
        return fill(masked, keys, columns, forward, axis)
    return table


def get_day_ahead_spans(day_ahead: DataFrame, settings: Settings) -> DataFrame:
    """Return each market's first and last day-ahead grid timestamp, clipped to the configured years in UTC."""
    min_ts = year_start_utc(settings.years.start, "UTC")
    max_ts = year_start_utc(settings.years.stop, "UTC") - settings.step
    spans = aggregate(
        day_ahead,
        MARKET_KEYS,
        span_start=f"greatest({floor_time('min(ts)', settings.step)}, {literal(min_ts)})",
        span_end=f"least({floor_time('max(ts)', settings.step)}, {literal(max_ts)})",
    )
    return spans.filter("span_start <= span_end")


@dataclass(frozen=True)
class Anchors:
    """Resampling inputs: each feed's materialized rows and each market's day-ahead span in the configured UTC years."""

    rows: TablesByFeed
    spans: DataFrame
    settings: Settings

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        feeds: Iterable[Feed],
        table_of: Callable[[Feed], DataFrame],
        settings: Settings,
    ) -> Anchors:
        """Build anchors from the consolidated tables ``table_of`` returns. ``feeds`` must include day-ahead prices."""

        def build_feed_anchors(feed: Feed) -> DataFrame:
            table = _rename_to_feature_names(table_of(feed), feed, settings)
            return materialize(
                fill_anchor_nulls(table, feed, MARKET_KEYS, settings),
                feed.table,
                series=True,
            )

        rows = build_feed_tables(spark, feeds, build_feed_anchors)
        return cls(
            rows,
            materialize(get_day_ahead_spans(rows[DAY_AHEAD_PRICES], settings), "spans"),
            settings,
        )

    def table(self, keys: Sequence[str] = MARKET_KEYS) -> DataFrame:
        """Build the feature table. Nulls remain where a real-time feed has no row and outside a feed's time range."""
        methods = (
            dict.fromkeys(HOURLY_FEEDS, "forward")
            | dict.fromkeys(REALTIME_FEEDS, "exact")
            | {WEATHER: "linear"}
        )
        tracks = [Track(rows, methods[feed]) for feed, rows in self.rows.items()]
        # Use 13-week chunks to keep the file count low when the table is written partitioned by market.
        grid = sample_on_grid(
            self.spans, tracks, keys, self.settings.step, 13 * self.settings.week_steps
        )
        return grid.drop("span_start", "span_end")


def build_aligned_features(lines: TablesByFeed, settings: Settings) -> DataFrame:
    """Build the feature table from raw lines without writing reports."""
    spark = lines[DAY_AHEAD_PRICES].sparkSession
    return Anchors.build(
        spark,
        lines,
        lambda feed: build_consolidated_table(lines[feed], feed, settings),
        settings,
    ).table()


def realtime_null_runs(tables: Iterable[DataFrame]) -> DataFrame:
    """Profile consolidated tables by market and column: nulls, null runs, and the longest run's length and bounds."""
    axis = time_axis(chunk=4 * WEEK)
    profiles = union_by_name(
        profile_null_runs(table, MARKET_KEYS, get_value_columns(table), axis)
        for table in tables
    )
    with_bounds = assign(
        profiles, run_start=from_micros("first_at"), run_end=from_micros("last_at")
    )
    return with_bounds.drop("row_count", "first_at", "last_at")


@working_tables()
def store_feature_table(
    spark: SparkSession,
    table_of: Callable[[Feed], DataFrame],
    out_dir: str,
    settings: Settings,
    tag: str = "",
) -> DataFrame:
    """Write the feature table partitioned by market, along with the real-time null run report, and return the table."""
    report = StoredTable(spark, f"{out_dir}/reports/realtime_null_runs")
    return StoredTable(spark, f"{out_dir}/{FEATURE_STAGE}").replace(
        Anchors.build(spark, ALL_FEEDS, table_of, settings).table(),
        MARKET_KEYS,
        tag,
        along_with=[
            lambda: report.replace(realtime_null_runs(map(table_of, REALTIME_FEEDS)))
        ],
    )


def feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Align prices, loads, forecasts and weather on each market's time grid and store them as one flat table.

    Hourly values are forward-filled. Real-time nulls are interpolated in time over all the feed's rows, including
    off-grid rows. Rows outside the configured years are still used as fill inputs.
    """

    @cache
    def get_consolidated_table(feed: Feed) -> DataFrame:
        table = build_consolidated_table(
            read_feed(spark, data_dir, feed, settings), feed, settings
        )
        return materialize(table, feed.table) if feed in REALTIME_FEEDS else table

    return store_feature_table(
        spark, get_consolidated_table, resolve_output_folder(spark, out_dir), settings
    )
