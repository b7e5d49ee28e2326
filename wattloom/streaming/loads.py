"""Streaming monitors for the load feed.

Timestamps are resolved from each line's own time zone label, so a line can be processed without the rest of its file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import REALTIME_LOADS, SOURCE_ORDER, ZONE_KEYS, ZONE_TIME_KEYS
from wattloom.functions.names import normalize_zone
from wattloom.functions.numbers import finite_or_null, floor_div
from wattloom.functions.sql import aggregate, assign, literal, is_in, select_columns
from wattloom.functions.times import (
    MICROSECOND,
    floor_time,
    from_fixed_offset,
    to_micros,
)
from wattloom.operators.changes import compute_changes
from wattloom.operators.dedup import keep_last
from wattloom.operators.quality import merge_intervals
from wattloom.settings import DEFAULTS, HOUR, Settings
from wattloom.sources.scratch import materialize, resolve_output_folder
from wattloom.sources.store import KeyedTable
from wattloom.streaming.journal import SeriesDays, maintain_by_affected_days
from wattloom.streaming.replay import DEFAULT_NUM_BATCHES, replay
from wattloom.streaming.upkeep import TableMaintainer, append_idempotently

_ZONE_DAY_KEYS = (*ZONE_KEYS, "day")


def get_tz_labelled_loads(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return load lines with a known zone, a timestamp and an exact time zone label, deriving ``ts`` from the label."""
    utc_ts_expr = f"""CASE time_zone
        WHEN {literal(settings.standard_label)} THEN {from_fixed_offset("time_stamp", settings.standard_utc_offset)}
        WHEN {literal(settings.daylight_label)} THEN {from_fixed_offset("time_stamp", settings.daylight_utc_offset)}
        END"""
    normalized_df = assign(
        lines,
        zone=normalize_zone("name"),
        ts=utc_ts_expr,
        load_mw=finite_or_null("load_mw"),
    )
    valid_df = normalized_df.filter(
        f"ts IS NOT NULL AND {is_in('zone', settings.zones)}"
    )
    return select_columns(valid_df, *ZONE_TIME_KEYS, *SOURCE_ORDER, "load_mw")


def hourly_load(loads: DataFrame) -> DataFrame:
    """Deduplicate readings, drop null loads and compute statistics per zone and UTC hour."""
    readings = keep_last(loads, ZONE_TIME_KEYS, SOURCE_ORDER).dropna(subset=["load_mw"])
    return aggregate(
        assign(readings, hour_start=floor_time("ts", HOUR)),
        [*ZONE_KEYS, "hour_start"],
        readings="count(*)",
        mean_load="avg(load_mw)",
        min_load="min(load_mw)",
        max_load="max(load_mw)",
    )


def maintain_hourly_load(
    lines: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> TableMaintainer:
    """Maintain hourly load statistics per zone.

    Affected days are recomputed because a correction can invalidate a previous minimum or maximum.
    """
    table = KeyedTable(
        lines.sparkSession, f"{out_dir}/hourly_load", [*ZONE_KEYS, "hour_start"], "day"
    )
    loads = assign(get_tz_labelled_loads(lines, settings), day="date(ts)")
    return maintain_by_affected_days(
        loads,
        table,
        ZONE_KEYS,
        lambda df: assign(hourly_load(df), day="date(hour_start)"),
        settings,
    )


def stream_hourly_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Maintain hourly load statistics per zone from the load stream, with late data and corrections applied."""
    out_dir = resolve_output_folder(spark, out_dir)
    lines = replay(spark, data_dir, REALTIME_LOADS.table, out_dir, batches)
    return maintain_hourly_load(lines, out_dir, settings).catch_up().drop("day")


def _find_days_to_recompute(
    intervals_df: DataFrame, calendar_df: DataFrame | None
) -> DataFrame:
    """Return the days with new intervals, plus the closest earlier day with readings for each.

    ``opening`` is the day's first reading time and ``next_opening`` is that of the next day with readings.
    ``calendar_df`` holds the stored ``opening`` per zone and day. The window operates on only one row per day.
    """
    days_df = intervals_df.selectExpr(
        *_ZONE_DAY_KEYS, "first_seen AS opening", "true AS touched"
    )
    if calendar_df is not None:
        days_df = days_df.unionByName(assign(calendar_df, touched="false"))
    day_window = "OVER (PARTITION BY market_id, zone ORDER BY day)"
    flagged_df = assign(
        aggregate(
            days_df, _ZONE_DAY_KEYS, opening="min(opening)", touched="bool_or(touched)"
        ),
        next_opening=f"lead(opening) {day_window}",
        touched=f"touched OR lead(touched) {day_window}",
    )
    return flagged_df.filter("touched").drop("touched")


def maintain_load_gaps(
    lines: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> TableMaintainer:
    """Maintain contiguous intervals of readings per zone and day, with any gap from ``last_seen`` to ``next_seen``.

    Readings are never retracted, so the intervals are the only state needed: late data extends, merges or adds them.
    ``next_seen`` is null if an interval is the last in its series or continues into the next day without a gap.
    """
    table = KeyedTable(
        lines.sparkSession, f"{out_dir}/load_gaps", [*ZONE_KEYS, "last_seen"], "day"
    )
    calendar = KeyedTable(lines.sparkSession, f"{table.path}.calendar", _ZONE_DAY_KEYS)
    step_micros = settings.step // MICROSECOND
    next_seen_expr = "nvl(lead(first_seen) OVER (PARTITION BY market_id, zone, day ORDER BY first_seen), next_opening)"
    missed_steps_expr = f"{floor_div(to_micros('next_seen') + ' - 1', step_micros)} - {floor_div(to_micros('last_seen'), step_micros)}"

    def process_batch(batch_df: DataFrame, tag: str) -> DataFrame:
        readings = batch_df.distinct().selectExpr(
            *ZONE_KEYS, "date(ts) AS day", "ts AS first_seen", "ts AS last_seen"
        )
        intervals_df = materialize(
            merge_intervals(readings, _ZONE_DAY_KEYS, settings.step), "stretches"
        )
        calendar_df = (
            calendar.read(among=intervals_df.select(*ZONE_KEYS))
            if calendar.exists()
            else None
        )
        days_df = materialize(
            _find_days_to_recompute(intervals_df, calendar_df), "days"
        )
        append_idempotently(calendar, tag, lambda: days_df.drop("next_opening"))
        existing_df = (
            SeriesDays.stored(days_df.select(*_ZONE_DAY_KEYS)).read(table)
            if table.exists()
            else None
        )
        if existing_df is not None:
            intervals_df = merge_intervals(
                intervals_df.union(existing_df.select(*intervals_df.columns)),
                _ZONE_DAY_KEYS,
                settings.step,
            )
        with_next_seen_df = assign(
            intervals_df.join(days_df, list(_ZONE_DAY_KEYS)), next_seen=next_seen_expr
        ).drop("opening", "next_opening")
        gaps_df = assign(
            with_next_seen_df,
            next_seen=f"if(next_seen > last_seen + {literal(settings.step)}, next_seen, NULL)",
        )
        gaps_df = assign(gaps_df, missed_steps=missed_steps_expr)
        return (
            gaps_df
            if existing_df is None
            else compute_changes(gaps_df, existing_df, [*table.keys, "day"])
        )

    readings = select_columns(
        get_tz_labelled_loads(lines, settings).dropna(subset=["load_mw"]),
        *ZONE_TIME_KEYS,
    )
    return TableMaintainer(readings, table, process_batch, settings)


def stream_load_gaps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Track outages in each zone's load stream, closing or splitting them when late data arrives."""
    out_dir = resolve_output_folder(spark, out_dir)
    lines = replay(spark, data_dir, REALTIME_LOADS.table, out_dir, batches)
    intervals_df = maintain_load_gaps(lines, out_dir, settings).catch_up()
    return intervals_df.dropna(subset=["next_seen"]).drop("day", "first_seen")
