"""Incrementally refresh a stored feature table, recomputing only the days that a delivery can affect.

A sidecar calendar table has one row per market, feed and day. It holds a digest of the day's consolidated rows and the
columns that have a value usable for gap filling. A change propagates no further than the nearest days with such a value
in each column, and only those days are needed to recompute it. Calendar days are in the feed's local time and feature
table days are in UTC, so each conversion pads the range by a day on both sides. All windows here hold one row per day.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import MARKET_KEYS, MARKET_TIME_KEYS, REALTIME_FEEDS, WEATHER, Feed
from wattloom.functions.sql import (
    aggregate,
    assign,
    listed,
    literal,
    select_columns,
    quoted,
)
from wattloom.functions.times import on_grid
from wattloom.operators.changes import DELETED, compute_changes
from wattloom.operators.reshape import union_by_name
from wattloom.plans.features import Anchors, TablesByFeed, read_feeds, get_value_columns
from wattloom.plans.lines import market_clock, build_wide_table
from wattloom.plans.weather import (
    mask_long_outage_series,
    pivot_stations_by_step,
    build_weather_knots,
)
from wattloom.settings import DAY, DEFAULTS, Settings
from wattloom.sources.scratch import materialize, resolve_output_folder, working_tables
from wattloom.sources.store import KeyedTable, day_range_predicate

_MARKET_DAY_KEYS = ["market_id", "day"]
_FEED_DAY_KEYS = ["market_id", "feed", "day"]
_DAY_WINDOW = "OVER (PARTITION BY market_id, feed, column ORDER BY day)"


def _get_calendar_table(table: KeyedTable) -> KeyedTable:
    return KeyedTable(table.spark, f"{table.path}.calendar", _FEED_DAY_KEYS)


def _build_market_tables(
    lines: TablesByFeed, days: DataFrame, settings: Settings
) -> TablesByFeed:
    """Consolidate each market feed for its entries in ``days``. Other days are pruned from the scans."""
    day_predicate = day_range_predicate(days, "time_stamp", "timestamp_ntz")

    def build_feed_table(feed: Feed) -> DataFrame:
        keyed_lines = assign(
            lines[feed].filter(day_predicate),
            feed=literal(feed.table),
            day="date(time_stamp)",
        )
        return build_wide_table(
            keyed_lines.join(days, _FEED_DAY_KEYS, "left_semi"), feed, settings
        )

    return {feed: build_feed_table(feed) for feed in lines if feed != WEATHER}


def _build_calendar_rows(table: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Build a feed's calendar rows. ``columns`` always includes ``ts``, as any row can extend the feed's time range."""
    is_fill_source = "true" if feed in REALTIME_FEEDS else on_grid("ts", settings.step)
    columns = get_value_columns(table)
    column_names_sql = ", ".join(
        f"if(bool_or({quoted(c)} IS NOT NULL AND {is_fill_source}), {literal(c)}, NULL)"
        for c in columns
    )
    return aggregate(
        assign(
            table,
            feed=literal(feed.table),
            day=f"date({market_clock(settings).to_local('ts')})",
        ),
        _FEED_DAY_KEYS,
        columns=f"array_compact(array('ts', {column_names_sql}))",
        digest=f"bit_xor(xxhash64(ts, transform(array({listed(columns)}), value -> nvl(value, double('NaN')))))",
    )


def _find_affected_days(old_calendar: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the UTC days from each changed day to each column's nearest populated days, or the market's date bounds."""
    combined = assign(old_calendar, changed="false").unionByName(
        assign(changes.drop(DELETED), changed="true")
    )
    merged_columns_expr = "array_distinct(flatten(collect_list(columns)))"
    days = aggregate(
        combined,
        _FEED_DAY_KEYS,
        changed="bool_or(changed)",
        columns=merged_columns_expr,
    )
    market_bounds = assign(
        days,
        first="min(day) OVER (PARTITION BY market_id)",
        last="max(day) OVER (PARTITION BY market_id)",
    )
    column_bounds = assign(
        assign(market_bounds, column="explode(columns)"),
        first=f"nvl(lag(day) {_DAY_WINDOW}, first)",
        last=f"nvl(lead(day) {_DAY_WINDOW}, last)",
    )
    ranges = (
        column_bounds.filter("changed").select("market_id", "first", "last").distinct()
    )
    return ranges.selectExpr(
        "market_id", "explode(sequence(first - 1, last + 1)) AS day"
    ).distinct()


def _find_required_days(calendar: DataFrame, affected_days: DataFrame) -> DataFrame:
    """Return the feed days that overlap the affected days, plus each column's nearest populated day on either side."""
    padded_days = affected_days.selectExpr(
        "market_id", "explode(sequence(day - 1, day + 1)) AS day"
    ).distinct()
    window_spec = "PARTITION BY market_id ORDER BY day"
    running_counts = assign(
        calendar.unionByName(padded_days, allowMissingColumns=True),
        before=f"count_if(feed IS NULL) OVER ({window_spec} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
        through=f"count_if(feed IS NULL) OVER ({window_spec})",
        total="count_if(feed IS NULL) OVER (PARTITION BY market_id)",
    )
    is_required = f"through > nvl(lag(before) {_DAY_WINDOW}, 0) OR nvl(lead(through) {_DAY_WINDOW}, total) > before"
    flagged_days = assign(
        assign(running_counts, column="explode(columns)"), needed=is_required
    )
    return flagged_days.filter("needed").select(*_FEED_DAY_KEYS).distinct()


def _build_features_for_days(anchors: Anchors, days: DataFrame) -> DataFrame:
    """Build the feature table rows for the given UTC days."""
    day_start = "cast(day AS timestamp_ntz)"
    last_step_offset = literal(DAY - anchors.settings.step)
    spans = assign(
        anchors.spans.join(days, list(MARKET_KEYS)),
        span_start=f"greatest(span_start, {day_start})",
        span_end=f"least(span_end, {day_start} + {last_step_offset})",
    )
    return replace(anchors, spans=spans.filter("span_start <= span_end")).table()


@working_tables()
def refresh_features(
    table: KeyedTable,
    all_lines: TablesByFeed,
    new_lines: TablesByFeed,
    delivery: str,
    settings: Settings,
) -> None:
    """Incrementally refresh a stored feature table with a delivery, whose lines must also be in ``all_lines``.

    Market feeds are read only around the changed days. Weather reports are checked in full for each market in the
    delivery, because outages are measured over a station's whole file; if that drops or restores a series, all its
    days change. Only changed rows are written, and ``first_delivery`` keeps the delivery that inserted each row.
    The calendar is written last, so an interrupted refresh is redone and repeating a completed one is a no-op.
    """
    calendar = _get_calendar_table(table)
    delivered_days = union_by_name(
        lines.selectExpr(
            "market_id", f"{literal(feed.table)} AS feed", "date(time_stamp) AS day"
        )
        for feed, lines in new_lines.items()
    )
    delivered_days = materialize(delivered_days.dropna().distinct(), "days")
    markets = delivered_days.select(*MARKET_KEYS)
    readings = mask_long_outage_series(
        all_lines[WEATHER].join(markets, list(MARKET_KEYS), "left_semi"), settings
    )

    tables = {
        **_build_market_tables(all_lines, delivered_days, settings),
        WEATHER: pivot_stations_by_step(readings, settings),
    }
    recomputed_entries = union_by_name(
        _build_calendar_rows(df, feed, settings) for feed, df in tables.items()
    )
    old_calendar = materialize(
        (
            calendar.read(among=markets)
            if calendar.exists()
            else recomputed_entries.filter("false")
        ),
        "calendar",
    )
    is_weather = f"feed = {literal(WEATHER.table)}"
    previous_entries = old_calendar.filter(is_weather).union(
        old_calendar.filter(f"NOT {is_weather}").join(
            delivered_days, _FEED_DAY_KEYS, "left_semi"
        )
    )
    changes = materialize(
        compute_changes(recomputed_entries, previous_entries, _FEED_DAY_KEYS),
        "calendar",
    )
    new_calendar = old_calendar.join(changes, _FEED_DAY_KEYS, "left_anti").unionByName(
        changes.filter(f"NOT {DELETED}").drop(DELETED)
    )

    affected_days = materialize(_find_affected_days(old_calendar, changes), "days")
    required_days = materialize(
        _find_required_days(new_calendar.filter(f"NOT {is_weather}"), affected_days),
        "days",
    )
    tables = {
        **_build_market_tables(all_lines, required_days, settings),
        WEATHER: build_weather_knots(readings, settings),
    }
    anchors = Anchors.build(table.spark, all_lines, tables.get, settings)
    updates_df = assign(
        _build_features_for_days(anchors, affected_days),
        first_delivery=literal(delivery),
    )
    if table.exists():
        existing_df = table.read(day_range_predicate(affected_days), affected_days)
        updates_df = compute_changes(
            updates_df,
            existing_df,
            MARKET_TIME_KEYS,
            keep_old=["day", "first_delivery"],
            time="ts",
        )
    table.append(updates_df)
    calendar.append(changes)


def refresh_feature_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build and store the feature table from files before the test year, then refresh it with the remaining files.

    ``added`` flags the rows inserted by the refresh. Existing rows are also updated if their filled values change.
    """
    lines = read_feeds(spark, data_dir, settings)
    year = settings.test_year
    initial_predicates = dict.fromkeys(lines, f"file_path < '{year}'")
    initial_predicates[WEATHER] = (
        f"coalesce(time_stamp < {literal(datetime(year, 1, 1))}, false)"
    )
    initial_lines = {
        feed: lines[feed].filter(predicate)
        for feed, predicate in initial_predicates.items()
    }
    new_lines = {
        feed: lines[feed].filter(f"NOT {predicate}")
        for feed, predicate in initial_predicates.items()
    }

    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/refreshed_feature_table",
        MARKET_TIME_KEYS,
        "day",
        "ts",
    )
    initial_delivery = f"before-{year}"
    if not _get_calendar_table(table).exists():
        refresh_features(
            table, initial_lines, initial_lines, initial_delivery, settings
        )
    refresh_features(table, lines, new_lines, f"since-{year}", settings)
    df = table.read()
    features = get_value_columns(df.drop("day", "first_delivery"))
    return select_columns(
        assign(df, added=f"first_delivery != {literal(initial_delivery)}"),
        *MARKET_TIME_KEYS,
        "added",
        *features,
    )
