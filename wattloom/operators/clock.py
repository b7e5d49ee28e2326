"""Convert local timestamps to UTC, using row order to resolve the ambiguous hour when DST ends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import assign, listed, literal, select_columns, quoted
from wattloom.functions.times import TimeZoneConverter


def localize(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    converter: TimeZoneConverter,
    wall_time: str = "time_stamp",
) -> DataFrame:
    """Add the UTC timestamp ``ts`` and a ``status`` to every row.

    Within the repeated hour, each key's local time must repeat or move backward exactly once in the given order.
    Rows before that point are ``daylight`` and the rest ``standard``. Otherwise all of them are ``unresolved``.
    Other rows are ``plain``, ``nonexistent`` (the skipped hour) or ``no_time``. ``ts`` is null unless the
    status is plain, daylight or standard.

    Assumes clocks go back by one hour. Only rows near a DST transition are shuffled,
    and the scan for those rows skips data that contains no such timestamps.
    """
    local_ts = quoted(wall_time)
    near_transition = converter.may_be_irregular(local_ts)
    regular_df = assign(
        df.filter(f"{local_ts} IS NULL OR NOT {near_transition}"),
        ts=converter.to_utc(local_ts),
        status=f"if({local_ts} IS NULL, 'no_time', 'plain')",
    )
    return regular_df.unionByName(
        select_columns(
            _resolve_ambiguous_times(
                df.filter(near_transition), keys, order, converter.zone, local_ts
            ),
            *regular_df.columns,
        )
    )


def _resolve_ambiguous_times(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], zone: str, local_ts: str
) -> DataFrame:
    with_utc = assign(
        df,
        _first=f"convert_timezone({literal(zone)}, 'UTC', {local_ts})",
        _date=f"date({local_ts})",
    )
    with_dst_flags = assign(
        with_utc,
        _exists=f"convert_timezone('UTC', {literal(zone)}, _first) = {local_ts}",
        _repeats=f"convert_timezone('UTC', {literal(zone)}, _first + INTERVAL 1 HOUR) = {local_ts}",
    )
    window = f"PARTITION BY {listed([*keys, '_date', '_repeats'])}"
    ordered_window = f"{window} ORDER BY {listed(order)}"
    with_transitions = assign(
        with_dst_flags, _back=f"{local_ts} <= lag({local_ts}) OVER ({ordered_window})"
    )
    with_status = assign(
        with_transitions,
        status=f"""CASE
            WHEN NOT _exists THEN 'nonexistent'
            WHEN NOT _repeats THEN 'plain'
            WHEN count_if(_back) OVER ({window}) != 1 THEN 'unresolved'
            WHEN count_if(_back) OVER ({ordered_window}) = 0 THEN 'daylight'
            ELSE 'standard' END""",
    )
    return assign(
        with_status,
        ts="""CASE WHEN status IN ('plain', 'daylight') THEN _first
                   WHEN status = 'standard' THEN _first + INTERVAL 1 HOUR END""",
    )
