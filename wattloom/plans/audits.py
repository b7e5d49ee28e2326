"""Data quality checks on raw feed lines: timestamps, headers and price distributions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.errors import raise_on_invalid_rows
from wattloom.feeds import (
    DAY_AHEAD_PRICES,
    MARKET_KEYS,
    REALTIME_LOADS,
    REALTIME_PRICES,
    SOURCE_ORDER,
    ZONE_KEYS,
)
from wattloom.functions.names import normalize_zone
from wattloom.functions.numbers import is_finite
from wattloom.functions.sql import aggregate, assign, literal, select_columns
from wattloom.functions.times import from_fixed_offset, year_month
from wattloom.operators.quality import check_complementary
from wattloom.operators.statistics import approximate_summary_exprs
from wattloom.plans.lines import read_feed, timed_lines
from wattloom.settings import DEFAULTS, Settings


def localize_wall_times(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert each real-time price line's local time to UTC and report the conversion status.

    Strict mode fails on nonexistent and unresolved times.
    """
    localized = timed_lines(
        read_feed(spark, data_dir, REALTIME_PRICES, settings), REALTIME_PRICES, settings
    )
    rows = select_columns(
        localized, "market_id", *SOURCE_ORDER, "zone", "time_stamp", "ts", "status"
    )
    if strict:
        raise_on_invalid_rows(
            rows.filter("status IN ('nonexistent', 'unresolved')"),
            "wall times without an instant",
        )
    return rows


def clock_label_audit(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare inferred DST with the load feed's time zone labels, and count unresolved lines they could recover."""
    localized = timed_lines(
        read_feed(spark, data_dir, REALTIME_LOADS, settings), REALTIME_LOADS, settings
    )

    def matches_label(label: str) -> str:
        # The byte length check excludes non-ASCII letters whose uppercase form is ASCII.
        return f"(upper(trim(time_zone)) = {literal(label)} AND octet_length(trim(time_zone)) = {len(label)})"

    with_dst_flags = assign(
        localized,
        labelled_daylight=f"CASE WHEN {matches_label(settings.daylight_label)} THEN true "
        f"WHEN {matches_label(settings.standard_label)} THEN false END",
        inferred_daylight=f"ts = {from_fixed_offset('time_stamp', settings.daylight_utc_offset)}",
    )
    return aggregate(
        with_dst_flags,
        MARKET_KEYS,
        lines="count(*)",
        agreeing="count_if(labelled_daylight = inferred_daylight)",
        disagreeing="count_if(labelled_daylight != inferred_daylight)",
        unlabelled="count_if(ts IS NOT NULL AND labelled_daylight IS NULL)",
        untimed="count_if(ts IS NULL)",
        recoverable="count_if(status = 'unresolved' AND labelled_daylight IS NOT NULL)",
    )


def audit_congestion_headers(day_ahead_lines: DataFrame) -> DataFrame:
    """Report, per market, how the full and truncated congestion columns are populated."""
    counts = check_complementary(
        day_ahead_lines, MARKET_KEYS, "congestion", "congestion_cut"
    )
    return counts.withColumnsRenamed(
        {"missing_first": "missing_full", "missing_second": "missing_cut"}
    )


def congestion_spelling_check(
    spark: SparkSession,
    data_dir: str,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Check that each day-ahead line has a congestion value under exactly one header variant.

    Strict mode fails if the two columns' null counts don't sum to the line count.
    """
    report = audit_congestion_headers(
        read_feed(spark, data_dir, DAY_AHEAD_PRICES, settings)
    )
    if strict:
        raise_on_invalid_rows(
            report.filter("NOT totals_ok"),
            "the congestion columns' nulls don't add up to the line count",
        )
    return report


def price_quantiles_approx(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile raw real-time prices with approximate quantiles by zone and month, before any cleaning."""
    lines = read_feed(spark, data_dir, REALTIME_PRICES, settings)
    prices = lines.filter(
        f"time_stamp IS NOT NULL AND name IS NOT NULL AND {is_finite('lbmp')}"
    )
    keyed = assign(
        prices, zone=normalize_zone("name"), month="trunc(date(time_stamp), 'month')"
    )
    summary = aggregate(
        keyed,
        [*ZONE_KEYS, "month"],
        **approximate_summary_exprs("lbmp", {"p01": 0.01, "p50": 0.5, "p99": 0.99}),
    )
    return assign(summary, month=year_month("month")).drop("mean", "std")
