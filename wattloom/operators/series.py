"""Order-dependent operators that avoid processing a whole series in a single task.

Each series is partitioned into chunks along its axis. Window functions run within each chunk, and a one-row summary
per chunk propagates values across any number of chunk boundaries. Results don't depend on the chunk width.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from wattloom.functions.numbers import floor_div
from wattloom.functions.sql import aggregate, assign, listed, select_columns, quoted
from wattloom.functions.times import MICROSECOND, to_micros
from wattloom.operators.groups import Columns, Groups, in_order
from wattloom.session import pickle_module_by_value
from wattloom.settings import DAY

pickle_module_by_value(__name__)

AXIS_COLUMN = "_at"
BEFORE, AFTER = "before", "after"
PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Axis:
    """A series' sort key and chunk width. ``sql`` must yield a non-null integer that is unique within the series."""

    sql: str
    chunk: int


def time_axis(column: str = "ts", chunk: timedelta = DAY) -> Axis:
    return Axis(to_micros(quoted(column)), chunk // MICROSECOND)


def row_axis(column: str, chunk: int = 4000) -> Axis:
    return Axis(quoted(column), chunk)


DEFAULT_TIME_AXIS = time_axis()


class Point(NamedTuple):
    """SQL expressions for an axis position and its value. Both are null if the point doesn't exist."""

    at: str
    value: str


def current_row_point(column: str) -> Point:
    """Return the current row as a point, which is null where ``column`` is null."""
    return Point(f"if({quoted(column)} IS NULL, NULL, {AXIS_COLUMN})", quoted(column))


def coalesce_points(*points: Point) -> Point:
    """Return the first non-null point."""
    return Point(*(f"coalesce({', '.join(exprs)})" for exprs in zip(*points)))


@dataclass(frozen=True)
class Neighbours:
    """Rows with their position in ``AXIS_COLUMN``, and each column's previous and next non-null points."""

    rows: DataFrame
    before: dict[str, Point]
    after: dict[str, Point]


def with_chunk_columns(df: DataFrame, axis: Axis) -> DataFrame:
    """Add each row's axis position (``AXIS_COLUMN``) and chunk ID (``_chunk``)."""
    return assign(
        assign(df, **{AXIS_COLUMN: axis.sql}), _chunk=floor_div(AXIS_COLUMN, axis.chunk)
    )


def _window_spec(keys: Sequence[str], *order: str) -> str:
    partition_clause = f"PARTITION BY {listed(keys)} " if keys else ""
    return f"{partition_clause}ORDER BY {listed(order)}"


def _nearest_non_null_sql(value_expr: str, side: str, window: str) -> str:
    """Return SQL for the nearest non-null value on one side.

    Lookahead uses a descending sort because an UNBOUNDED FOLLOWING frame takes quadratic time.
    """
    return f"last({value_expr}, true) OVER ({window} {'ASC' if side == BEFORE else 'DESC'} {PRECEDING_ROWS_FRAME})"


def get_cross_chunk_points(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], sides: Sequence[str]
) -> DataFrame:
    """Return padding rows for each chunk, holding each column's nearest non-null values from other chunks."""
    unpivoted = rows.selectExpr(
        *map(quoted, keys),
        "_chunk",
        AXIS_COLUMN,
        f"posexplode(array({listed(columns)})) AS (_column, _value)",
    )
    point = current_row_point("_value")
    cross_chunk_window = _window_spec([*keys, "_column"], "_chunk")
    boundary_exprs, point_exprs = {}, []
    for side in sides:
        agg_name = "max" if side == BEFORE else "min"
        boundary_exprs[f"_{side}_at"] = f"{agg_name}({point.at})"
        boundary_exprs[f"_{side}"] = f"{agg_name}_by({point.value}, {point.at})"
        position_expr = _nearest_non_null_sql(f"_{side}_at", side, cross_chunk_window)
        value_expr = _nearest_non_null_sql(f"_{side}", side, cross_chunk_window)
        point_exprs.append(
            f"struct({position_expr} AS {AXIS_COLUMN}, {value_expr} AS _value)"
        )
    chunk_neighbours = assign(
        aggregate(unpivoted, [*keys, "_column", "_chunk"], **boundary_exprs),
        _points=f"array({', '.join(point_exprs)})",
    )
    non_null_points = chunk_neighbours.selectExpr(
        *map(quoted, keys), "_chunk", "_column", "inline(_points)"
    ).filter(f"{AXIS_COLUMN} IS NOT NULL")
    column_exprs = [
        f"if(_column = {i}, _value, NULL) AS {quoted(column)}"
        for i, column in enumerate(columns)
    ]
    return non_null_points.selectExpr(
        *map(quoted, keys), "_chunk", AXIS_COLUMN, *column_exprs, "true AS _borrowed"
    )


def find_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    axis: Axis = DEFAULT_TIME_AXIS,
    sides: Sequence[str] = (BEFORE, AFTER),
) -> Neighbours:
    """Find the nearest non-null values strictly before and after each row, for each double column.

    Point fields that the caller doesn't use are pruned from the query plan.
    """
    chunked = with_chunk_columns(df, axis)
    padded = chunked.unionByName(
        get_cross_chunk_points(chunked, keys, columns, sides), allowMissingColumns=True
    )
    chunk_window = _window_spec([*keys, "_chunk"], AXIS_COLUMN)
    lookup_exprs = {}
    points_by_side = {BEFORE: {}, AFTER: {}}
    for side in sides:
        for i, column in enumerate(columns):
            points_by_side[side][column] = Point(f"_{side}_at_{i}", f"_{side}_{i}")
            lookup_exprs.update(
                zip(
                    points_by_side[side][column],
                    (
                        _nearest_non_null_sql(expr, side, chunk_window)
                        for expr in current_row_point(column)
                    ),
                )
            )
    return Neighbours(
        assign(padded, **lookup_exprs).filter("_borrowed IS NULL"),
        points_by_side[BEFORE],
        points_by_side[AFTER],
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    chunk: str,
    order: Sequence[str],
    output_column: str = "position",
) -> DataFrame:
    """Add a zero-based row number per series, ordered by ``chunk`` and then ``order``. Keys must not be null."""
    chunk_keys = [*keys, chunk]
    chunk_sizes = aggregate(df, chunk_keys, _size="count(*)")
    offsets = assign(
        chunk_sizes,
        _offset=f"coalesce(sum(_size) OVER ({_window_spec(keys, chunk)} {PRECEDING_ROWS_FRAME}), 0)",
    )
    ranked = assign(df, _rank=f"row_number() OVER ({_window_spec(chunk_keys, *order)})")
    # The rows are already partitioned and sorted by chunk, so only the offsets are shuffled.
    joined = ranked.join(offsets.hint("merge"), chunk_keys)
    return joined.selectExpr(
        *map(quoted, df.columns), f"_offset + _rank - 1 AS {quoted(output_column)}"
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    axis: Axis = DEFAULT_TIME_AXIS,
    output_column: str = "position",
) -> DataFrame:
    """Add a zero-based row number per series, ordered by ``axis``."""
    return number_rows(
        with_chunk_columns(df, axis), keys, "_chunk", [AXIS_COLUMN], output_column
    ).drop(AXIS_COLUMN, "_chunk")


def with_running_min(
    df: DataFrame, keys: Sequence[str], value_expr: str, axis: Axis, output_column: str
) -> DataFrame:
    """Add the running minimum of a SQL expression, including the current row. Keys must not be null."""
    chunk_keys = [*keys, "_chunk"]
    chunked = with_chunk_columns(df, axis)
    chunk_mins = aggregate(chunked, chunk_keys, _earlier=f"min({value_expr})")
    preceding_mins = assign(
        chunk_mins,
        _earlier=f"min(_earlier) OVER ({_window_spec(keys, '_chunk')} {PRECEDING_ROWS_FRAME})",
    )
    within_chunk_mins = assign(
        chunked,
        _inside=f"min({value_expr}) OVER ({_window_spec(chunk_keys, AXIS_COLUMN)})",
    )
    joined = within_chunk_mins.join(preceding_mins.hint("merge"), chunk_keys)
    return joined.selectExpr(
        *map(quoted, df.columns), f"least(_earlier, _inside) AS {quoted(output_column)}"
    )


def _lag_chunk(chunk: pa.Table, columns: Sequence[str], rows: int) -> Columns:
    chunk = in_order(chunk, AXIS_COLUMN)
    current = chunk[rows:]
    lagged, current = chunk[: len(current)].filter(current["_own"]), current.filter(
        current["_own"]
    )
    return {
        name: (lagged if name in columns else current)[name]
        for name in chunk.column_names
    }


def lag_rows(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rows: int,
    position_expr: str,
) -> DataFrame:
    """Lag ``columns`` by ``rows`` rows, dropping rows that have no predecessor at that offset.

    ``position_expr`` is SQL that yields consecutive row numbers. Each chunk is padded with the last ``rows`` rows
    of the previous chunk, so a single shuffle of packed chunks is enough.
    """
    if rows < 1:
        raise ValueError("the lag must be at least one row")
    chunk_width = max(12 * rows, 2000)
    chunked = assign(
        assign(df, **{AXIS_COLUMN: position_expr}),
        _home=floor_div(AXIS_COLUMN, chunk_width),
    )
    target_chunks_expr = f"if(pmod({AXIS_COLUMN}, {chunk_width}) >= {chunk_width - rows}, array(_home, _home + 1), array(_home))"
    padded = assign(
        assign(chunked, _chunk=f"explode({target_chunks_expr})"), _own="_chunk = _home"
    ).drop("_home")
    lag_fn = partial(_lag_chunk, columns=list(columns), rows=rows)
    fields = (field for field in df.schema if field.name not in keys)
    return select_columns(
        Groups.of([padded], [*keys, "_chunk"]).apply(lag_fn, fields), *df.columns
    )
