"""Validation and deduplication rules for raw market feed lines, shared by batch and streaming jobs.

A valid line has a resolvable timestamp and, except in load forecasts, a known zone. For each market, zone
and timestamp, the last line in source order is kept in full, so a correction can also set a value to null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    DAY_AHEAD_PRICES,
    LOAD_FORECASTS,
    MARKET_TIME_KEYS,
    REALTIME_LOADS,
    SOURCE_ORDER,
    ZONE_TIME_KEYS,
    Feed,
)
from wattloom.functions.names import normalize_zone
from wattloom.functions.numbers import finite_or_null, sum_header_variants
from wattloom.functions.sql import assign, is_in, select_columns, quoted
from wattloom.functions.times import TimeZoneConverter
from wattloom.operators.clock import localize
from wattloom.operators.dedup import keep_last
from wattloom.operators.reshape import pivot_wide, wide_column_name
from wattloom.session import limit_codegen_method_size
from wattloom.settings import Settings
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import read_table, require_columns


def market_clock(settings: Settings) -> TimeZoneConverter:
    return TimeZoneConverter(settings.time_zone, settings.years)


def read_feed(
    spark: SparkSession, data_dir: str, feed: Feed, settings: Settings
) -> DataFrame:
    """Read a feed's raw lines and validate the schema. Missing load forecast zones are added as null columns."""
    limit_codegen_method_size(spark)
    lines = read_table(spark, data_dir, feed.table)
    if feed == LOAD_FORECASTS:
        lines = assign(
            lines,
            **{
                zone: "double(NULL)"
                for zone in feed.columns(settings)
                if zone not in lines.columns
            },
        )
        require_columns(
            lines, dict.fromkeys(feed.columns(settings), "double"), feed.table
        )
    return lines


def get_dedup_keys(feed: Feed) -> tuple[str, ...]:
    """Return the key columns used to deduplicate a feed's lines."""
    return MARKET_TIME_KEYS if feed == LOAD_FORECASTS else ZONE_TIME_KEYS


def line_value_exprs(feed: Feed, settings: Settings) -> dict[str, str]:
    """Return a SQL expression for each value column, converting NaN and infinities to null."""
    if feed == LOAD_FORECASTS:
        return {
            column: finite_or_null(quoted(column)) for column in feed.columns(settings)
        }
    if feed == REALTIME_LOADS:
        return {"load": finite_or_null("load_mw")}
    value_exprs = {measure: finite_or_null(measure) for measure in feed.measures}
    if feed == DAY_AHEAD_PRICES:
        value_exprs["congestion"] = sum_header_variants("congestion", "congestion_cut")
    return value_exprs


def timed_lines(lines: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Add each line's ``zone``, UTC timestamp ``ts``, conversion ``status`` and, if invalid, rejection ``reason``."""
    keys = ["market_id", "file_path"]
    is_known_zone = "true"
    if feed != LOAD_FORECASTS:
        lines = assign(lines, zone=normalize_zone("name"))
        keys = [*keys, "zone"]
        is_known_zone = is_in("zone", settings.zones)
    localized = localize(lines, keys, ["line_no"], market_clock(settings))
    return assign(
        localized,
        reason=f"CASE WHEN ts IS NULL THEN status WHEN {is_known_zone} THEN NULL ELSE 'unknown_zone' END",
    )


def select_line_values(
    localized: DataFrame, feed: Feed, settings: Settings
) -> DataFrame:
    """Select the key, source order and value columns from localized lines."""
    value_exprs = line_value_exprs(feed, settings)
    return select_columns(
        assign(localized, **value_exprs),
        *get_dedup_keys(feed),
        *SOURCE_ORDER,
        *value_exprs,
    )


def get_valid_lines(lines: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Return the key, source order and value columns of valid lines."""
    localized = timed_lines(lines, feed, settings).filter(
        "status IN ('plain', 'daylight', 'standard')"
    )
    if feed != LOAD_FORECASTS:
        localized = localized.filter(is_in("zone", settings.zones))
    return select_line_values(localized, feed, settings)


def winning_lines(lines: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Deduplicate valid lines, keeping the last in source order for each key."""
    return keep_last(
        get_valid_lines(lines, feed, settings),
        get_dedup_keys(feed),
        SOURCE_ORDER,
        time="ts",
    )


def build_wide_table(
    lines: DataFrame,
    feed: Feed,
    settings: Settings,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per market and timestamp with a valid line in any zone. ``columns`` defaults to all values."""
    columns = list(feed.columns(settings)) if columns is None else columns
    valid_lines = get_valid_lines(lines, feed, settings)
    chunk_options = {"time": "ts", "weeks": feed.chunk_weeks}
    if feed == LOAD_FORECASTS:
        wide = keep_last(
            select_columns(valid_lines, *MARKET_TIME_KEYS, *SOURCE_ORDER, *columns),
            MARKET_TIME_KEYS,
            SOURCE_ORDER,
            **chunk_options,
        )
    else:
        measures = [
            m
            for m in feed.measures
            if any(wide_column_name(m, zone) in columns for zone in settings.zones)
        ]
        zones = [
            zone
            for zone in settings.zones
            if any(wide_column_name(m, zone) in columns for m in measures)
        ]
        wide = pivot_wide(
            valid_lines,
            MARKET_TIME_KEYS,
            "zone",
            zones,
            measures,
            latest_by=SOURCE_ORDER,
            **chunk_options,
        )
    return select_columns(wide, *MARKET_TIME_KEYS, *columns)


def get_discarded_lines(
    localized: DataFrame,
    latest_lines: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = SOURCE_ORDER,
) -> DataFrame:
    """Return invalid and ``superseded`` lines with a ``reason``, the latter with the retained line's source order.

    Only ``latest_lines`` with ``copies > 1`` are joined back. Duplicates are normally rare, so the join stays small.
    """
    duplicate_keys = select_columns(
        latest_lines.filter("copies > 1"), *keys, *order
    ).withColumnsRenamed({c: f"winner_{c}" for c in order})
    is_latest = " AND ".join(f"{c} = winner_{c}" for c in order)
    duplicates = localized.filter("reason IS NULL").join(
        materialize(duplicate_keys, "contested"), list(keys)
    )
    superseded = assign(duplicates.filter(f"NOT ({is_latest})"), reason="'superseded'")
    return localized.filter("reason IS NOT NULL").unionByName(
        superseded, allowMissingColumns=True
    )
