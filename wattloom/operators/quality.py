"""Missing data profiling: null counts, consecutive null runs and missing time steps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattloom.functions.numbers import floor_div, is_finite
from wattloom.functions.sql import (
    aggregate,
    assign,
    listed,
    literal,
    select_columns,
    quoted,
)
from wattloom.functions.times import MICROSECOND, from_micros, on_grid, to_micros
from wattloom.operators.groups import Columns, Groups, columns_of, in_order, integers
from wattloom.operators.reshape import unpivot
from wattloom.operators.series import (
    AXIS_COLUMN,
    BEFORE,
    DEFAULT_TIME_AXIS,
    PRECEDING_ROWS_FRAME,
    Axis,
    with_chunk_columns,
    find_neighbours,
    row_axis,
)
from wattloom.session import pickle_module_by_value
from wattloom.sources.scratch import materialize

pickle_module_by_value(__name__)

_NULL_RUN_TYPE = "struct<length: bigint, first_at: bigint, last_at: bigint>"
_CHUNK_RUNS_SCHEMA = f"series string, _values bigint, _nulls bigint, _runs bigint, _longest {_NULL_RUN_TYPE}, _head {_NULL_RUN_TYPE}, _tail {_NULL_RUN_TYPE}"


def count_nulls(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and ``nulls`` for each key and column (``feature``)."""
    null_count_exprs = {
        column: f"count(*) - count({quoted(column)})" for column in columns
    }
    counts = aggregate(df, keys, row_count="count(*)", **null_count_exprs)
    return unpivot(
        counts, [*keys, "row_count"], dict(zip(columns, columns)), "feature", "nulls"
    )


def check_complementary(
    df: DataFrame, keys: Sequence[str], first: str, second: str
) -> DataFrame:
    """Check, per key, that each row has a finite value in exactly one of two columns.

    ``totals_ok`` only compares totals, so a row with neither value can offset a row with both.
    ``lines_ok`` is true only if every row passes the check.
    """
    has_first = is_finite(quoted(first))
    has_second = is_finite(quoted(second))
    counts = aggregate(
        df,
        keys,
        lines="count(*)",
        missing_first=f"count_if(NOT {has_first})",
        missing_second=f"count_if(NOT {has_second})",
        both_missing=f"count_if(NOT {has_first} AND NOT {has_second})",
        both_set=f"count_if({has_first} AND {has_second})",
    )
    return assign(
        counts,
        totals_ok="missing_first + missing_second = lines",
        lines_ok="both_missing + both_set = 0",
    )


def _summarize_null_runs(positions: np.ndarray, is_null: np.ndarray) -> dict:
    starts, stops = (
        np.flatnonzero(np.diff(is_null, prepend=False, append=False)).reshape(-1, 2).T
    )
    lengths = stops - starts

    def get_run(index: int) -> dict:
        return {
            "length": lengths[index],
            "first_at": positions[starts[index]],
            "last_at": positions[stops[index] - 1],
        }

    return {
        "_values": len(positions) - lengths.sum(),
        "_nulls": lengths.sum(),
        "_runs": len(lengths),
        "_longest": get_run(lengths.argmax()) if len(lengths) else None,
        "_head": get_run(0) if is_null[0] else None,
        "_tail": get_run(-1) if is_null[-1] else None,
    }


def _profile_chunk(
    rows: pa.Table, columns: Sequence[str], schema: pa.Schema
) -> Columns:
    rows = in_order(rows, AXIS_COLUMN)
    positions = integers(rows[AXIS_COLUMN])
    summaries = [
        {"series": column, **_summarize_null_runs(positions, rows[column].to_numpy())}
        for column in columns
    ]
    return columns_of(pa.Table.from_pylist(summaries, schema))


def _profile_null_runs_by_chunk(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], axis: Axis
) -> DataFrame:
    """Return counts and the longest, leading (``_head``) and trailing (``_tail``) null runs per chunk and column.

    Only a one-bit null flag per value is shuffled, packed by chunk.
    """
    chunk_keys = [*keys, "_chunk"]
    output_schema = StructType.fromDDL(_CHUNK_RUNS_SCHEMA)
    null_flags = assign(
        select_columns(
            with_chunk_columns(df, axis), *chunk_keys, AXIS_COLUMN, *columns
        ),
        **{c: f"{quoted(c)} IS NULL" for c in columns},
    )
    profile_fn = partial(
        _profile_chunk, columns=list(columns), schema=to_arrow_schema(output_schema)
    )
    return Groups.of([null_flags], chunk_keys).apply(profile_fn, output_schema)


def _with_continued_runs(chunk_profiles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_continued``: a chunk's leading null run extended back to its start, if it began in an earlier chunk."""
    window = f"PARTITION BY {listed([*keys, 'series'])} ORDER BY _chunk"
    flagged = assign(
        chunk_profiles,
        _goes_on=f"_head IS NOT NULL AND lag(_tail) OVER ({window}) IS NOT NULL",
        _earlier=f"coalesce(sum(_nulls) OVER ({window} {PRECEDING_ROWS_FRAME}), 0)",
    )
    tail_starts_in_chunk = "_tail IS NOT NULL AND (_values > 0 OR NOT _goes_on)"
    run_start_expr = f"if({tail_starts_in_chunk}, struct(_tail.first_at AS at, _earlier + _nulls - _tail.length AS earlier), NULL)"
    with_run_start = assign(
        flagged,
        _start=f"last({run_start_expr}, true) OVER ({window} {PRECEDING_ROWS_FRAME})",
    )
    merged_run_expr = "struct(_earlier + _head.length - _start.earlier AS length, _start.at AS first_at, _head.last_at AS last_at)"
    return assign(with_run_start, _continued=f"if(_goes_on, {merged_run_expr}, NULL)")


def filter_long_null_runs(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    longer_than: int,
    axis: Axis = DEFAULT_TIME_AXIS,
) -> DataFrame:
    """Return the rows in runs of more than ``longer_than`` consecutive nulls in ``column``."""
    neighbours = find_neighbours(df, keys, [column], axis, sides=[BEFORE])
    # Wrap the join key in a struct to make it null-safe: a leading run has no preceding point.
    null_rows = assign(
        neighbours.rows.where(f"{quoted(column)} IS NULL"),
        _run=f"struct({neighbours.before[column].at})",
    )
    null_rows = materialize(select_columns(null_rows, *df.columns, "_run"), "nulls")
    run_keys = [*keys, "_run"]
    long_runs = materialize(
        aggregate(null_rows, run_keys, length="count(*)").where(
            f"length > {longer_than}"
        ),
        "runs",
    )
    return select_columns(null_rows.join(long_runs, run_keys, "left_semi"), *df.columns)


def profile_null_runs(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    axis: Axis = DEFAULT_TIME_AXIS,
) -> DataFrame:
    """Return ``row_count``, ``nulls``, ``runs`` and ``longest_run`` for each key and column (``series``).

    ``first_at`` and ``last_at`` are the axis bounds of the longest run. Ties resolve to the earliest run.
    """
    chunk_profiles = _with_continued_runs(
        _profile_null_runs_by_chunk(df, keys, columns, axis), keys
    )
    longest_run_expr = "min_by(_longest, struct(-_longest.length, _longest.first_at)) FILTER (WHERE _runs > 0)"
    return aggregate(
        assign(
            chunk_profiles,
            _longest="if(_continued.length >= _longest.length, _continued, _longest)",
        ),
        [*keys, "series"],
        row_count="sum(_values + _nulls)",
        nulls="sum(_nulls)",
        runs="sum(_runs) - count(_continued)",
        longest_run="coalesce(max(_longest.length), 0)",
        first_at=f"({longest_run_expr}).first_at",
        last_at=f"({longest_run_expr}).last_at",
    )


def find_missing_step_ranges(
    df: DataFrame, keys: Sequence[str], step: timedelta, time: str = "ts"
) -> DataFrame:
    """Return one row per maximal range of grid steps missing from a series, without generating the grid.

    The grid spans the series' timestamps, rounded down. ``off_grid_rows`` counts the rows within the range's steps.
    """
    step_micros = step // MICROSECOND
    is_on_grid = on_grid(quoted(time), step)
    occupied_steps = aggregate(
        assign(df, _step=floor_div(to_micros(quoted(time)), step_micros)),
        [*keys, "_step"],
        _present=f"max(if({is_on_grid}, 1D, NULL))",
        _occupied="max(1D)",
        _strays=f"count_if(NOT {is_on_grid})",
    )
    neighbours = find_neighbours(
        occupied_steps, keys, ["_present", "_occupied"], row_axis("_step")
    )
    # Each occupied step yields a range covering the empty steps after it, plus itself if it has no on-grid row.
    partial_ranges = neighbours.rows.selectExpr(
        *map(quoted, keys),
        f"if(_present = 1, _step, {neighbours.before['_present'].at}) AS _run",
        "if(_present = 1, _step + 1, _step) AS _first",
        f"coalesce({neighbours.after['_occupied'].at} - 1, _step) AS _last",
        "if(_present = 1, 0, _strays) AS _strays",
    )
    return aggregate(
        partial_ranges.where("_first <= _last"),
        [*keys, "_run"],
        first_step=from_micros(f"min(_first) * {step_micros}L"),
        last_step=from_micros(f"max(_last) * {step_micros}L"),
        steps="sum(_last - _first + 1)",
        off_grid_rows="sum(_strays)",
    ).drop("_run")


def merge_intervals(
    df: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Merge each key's intervals (``first_seen`` to ``last_seen``) that overlap or are at most ``max_gap`` apart.

    All rows for a key are processed in one task, so pre-merge large series by day.
    """
    window = f"PARTITION BY {listed(keys)} ORDER BY first_seen, last_seen"
    prev_max_end = f"max(last_seen) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged = assign(df, _breaks=f"first_seen > {prev_max_end} + {literal(max_gap)}")
    with_interval_id = assign(flagged, _stretch=f"count_if(_breaks) OVER ({window})")
    merged = aggregate(
        with_interval_id,
        [*keys, "_stretch"],
        first_seen="min(first_seen)",
        last_seen="max(last_seen)",
    )
    return merged.drop("_stretch")
