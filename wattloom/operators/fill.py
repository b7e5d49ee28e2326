"""Fill nulls from neighbouring values, and resample series to a regular grid."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wattloom.functions.numbers import floor_div
from wattloom.functions.sql import assign, select_columns, quoted
from wattloom.functions.times import MICROSECOND, from_micros, on_grid
from wattloom.operators.groups import Columns, Groups, columns_of, in_order, integers
from wattloom.operators.sampling import SamplingStrategy, sample
from wattloom.operators.series import (
    AFTER,
    AXIS_COLUMN,
    BEFORE,
    DEFAULT_TIME_AXIS,
    Axis,
    Point,
    get_cross_chunk_points,
    coalesce_points,
    with_chunk_columns,
    find_neighbours,
    current_row_point,
    time_axis,
)
from wattloom.session import pickle_module_by_value
from wattloom.settings import WEEK

pickle_module_by_value(__name__)

FillRule = Callable[[str, Point, Point], str]
"""Builds a SQL expression for the value at an axis position from the nearest points before and after it."""

_STEPS_PER_ARRAY = 4096


def unfilled(at: str, before: Point, after: Point) -> str:
    """Use exact matches only, leaving other positions null."""
    return f"if({before.at} = {at}, {before.value}, NULL)"


def forward(at: str, before: Point, after: Point) -> str:
    """Forward-fill from the nearest earlier value."""
    return before.value


def backward(at: str, before: Point, after: Point) -> str:
    """Backward-fill from the nearest later value."""
    return f"if({before.at} = {at}, {before.value}, {after.value})"


def linear(at: str, before: Point, after: Point) -> str:
    """Interpolate linearly. Leading nulls stay null, and trailing nulls are forward-filled."""
    fraction = f"(({at} - {before.at}) / ({after.at} - {before.at}))"
    return f"coalesce({before.value} + ({after.value} - {before.value}) * {fraction}, {before.value})"


def linear_to_edges(at: str, before: Point, after: Point) -> str:
    """Interpolate like :func:`linear`, and also backward-fill leading nulls."""
    return f"coalesce({linear(at, before, after)}, {after.value})"


_SAMPLINGS = {
    forward: SamplingStrategy("forward", trailing=True),
    backward: SamplingStrategy("backward", leading=True),
    linear: SamplingStrategy("linear", trailing=True),
    linear_to_edges: SamplingStrategy("linear", leading=True, trailing=True),
}


def _get_boundary_rows(rows: pa.Table, columns: Sequence[str]) -> Columns:
    """Return the rows with each column's first and last non-null value. An all-null chunk still returns one row."""
    rows = in_order(rows.select([AXIS_COLUMN, *columns]), AXIS_COLUMN)
    valid_indices = (
        np.flatnonzero(rows[column].is_valid().to_numpy()) for column in columns
    )
    return columns_of(
        rows.take(
            sorted(
                {0}.union(
                    *(
                        indices[[0, -1]].tolist()
                        for indices in valid_indices
                        if len(indices)
                    )
                )
            )
        )
    )


def _fill_chunk(
    rows: pa.Table, far: pa.Table, columns: Sequence[str], how: SamplingStrategy
) -> Columns:
    rows = in_order(rows, AXIS_COLUMN)
    chunk_points = rows.select([AXIS_COLUMN, *columns])
    points = in_order(
        pa.concat_tables(
            [
                chunk_points,
                far.select(chunk_points.column_names).cast(chunk_points.schema),
            ]
        ).combine_chunks(),
        AXIS_COLUMN,
    )
    row_positions = integers(rows[AXIS_COLUMN])
    point_positions = integers(points[AXIS_COLUMN])
    filled = columns_of(rows)
    for column in columns:
        if rows[column].null_count:
            null_mask = rows[column].is_null().to_numpy()
            valid_mask = points[column].is_valid().to_numpy()
            (values,) = sample(
                point_positions[valid_mask],
                [points[column].filter(valid_mask)],
                row_positions[null_mask],
                how,
            )
            filled[column] = pc.replace_with_mask(
                rows[column].combine_chunks(), null_mask, values
            )
    return filled


def fill(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    rule: FillRule,
    axis: Axis = DEFAULT_TIME_AXIS,
) -> DataFrame:
    """Fill nulls in each series using ``rule``, across gaps of any length. Non-null values are unchanged.

    :func:`linear` weights by elapsed time on a time axis and by row count on a row-position axis. Built-in rules
    run on one Arrow chunk at a time; custom rules are evaluated as SQL over each row's neighbours.
    """
    if rule in _SAMPLINGS:
        rows, columns = with_chunk_columns(df, axis), list(columns)
        chunks = Groups.of([rows], [*keys, "_chunk"])
        boundary_rows = chunks.apply(
            partial(_get_boundary_rows, columns=columns),
            (rows.schema[c] for c in (AXIS_COLUMN, *columns)),
        )
        cross_chunk_points = get_cross_chunk_points(
            boundary_rows, keys, columns, (BEFORE, AFTER)
        )
        fields = (field for field in df.schema if field.name not in keys)
        return select_columns(
            chunks.apply(
                partial(_fill_chunk, columns=columns, how=_SAMPLINGS[rule]),
                fields,
                cross_chunk_points,
            ),
            *df.columns,
        )
    neighbours = find_neighbours(df, keys, columns, axis)
    fill_exprs = {
        c: f"coalesce({quoted(c)}, {rule(AXIS_COLUMN, neighbours.before[c], neighbours.after[c])})"
        for c in columns
    }
    return select_columns(assign(neighbours.rows, **fill_exprs), *df.columns)


def resample(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    step: timedelta,
    rule: FillRule = unfilled,
    *,
    use_off_grid: bool = False,
    time: str = "ts",
    chunk: timedelta = WEEK,
) -> DataFrame:
    """Resample each series to one row per step, from its first to its last timestamp, both rounded down.

    Off-grid rows only extend the grid's range unless ``use_off_grid`` is set. Neighbours are looked up on the
    input rows, and each row then emits the steps up to the next one, so the upsampled output is never sorted.
    """
    step_micros = step // MICROSECOND
    is_usable = "true" if use_off_grid else on_grid(quoted(time), step)
    value_exprs = {c: f"if({is_usable}, {quoted(c)}, NULL)" for c in columns}
    rows = assign(select_columns(df, *keys, time, *columns), **value_exprs, _row="0D")
    neighbours = find_neighbours(rows, keys, [*columns, "_row"], time_axis(time, chunk))

    rounded_down = floor_div(AXIS_COLUMN, step_micros)
    rounded_up = floor_div(f"{AXIS_COLUMN} + {step_micros - 1}", step_micros)
    last_before_next = floor_div(f"{neighbours.after['_row'].at} - 1", step_micros)
    bounds = {
        "_first": f"if({neighbours.before['_row'].at} IS NULL, {rounded_down}, {rounded_up})",
        "_last": f"coalesce({last_before_next}, {rounded_down})",
    }
    at = f"(_step * {step_micros}L)"
    endpoint_exprs, output_exprs = {}, []
    for i, column in enumerate(columns):
        left = Point(f"_left_at_{i}", f"_left_{i}")
        right = Point(f"_right_at_{i}", f"_right_{i}")
        endpoint_exprs.update(
            zip(
                left,
                coalesce_points(current_row_point(column), neighbours.before[column]),
            )
        )
        endpoint_exprs.update(zip(right, neighbours.after[column]))
        if use_off_grid:
            left, right = _get_bracketing_points(at, left, right)
        output_exprs.append(f"{rule(at, left, right)} AS {quoted(column)}")
    spans = select_columns(
        assign(neighbours.rows, **bounds, **endpoint_exprs),
        *keys,
        *bounds,
        *endpoint_exprs,
    )
    return explode_range(spans, "_first", "_last", "_step").selectExpr(
        *map(quoted, keys), f"{from_micros(at)} AS {quoted(time)}", *output_exprs
    )


def _get_bracketing_points(at: str, left: Point, right: Point) -> tuple[Point, Point]:
    """Return the points before and after a grid step.

    A series' first step may precede the row that emits it, in which case ``left`` is the point after the step.
    """
    precedes_left = f"{left.at} > {at}"
    before = Point(*(f"if({precedes_left}, NULL, {expr})" for expr in left))
    return before, Point(
        *(
            f"if({precedes_left}, {left_expr}, {right_expr})"
            for left_expr, right_expr in zip(left, right)
        )
    )


def explode_range(
    df: DataFrame, first: str, last: str, output_column: str
) -> DataFrame:
    """Repeat each row for every integer from ``first`` to ``last``, exploding in chunks to limit array size."""
    chunks = assign(
        df,
        _piece=f"explode(if({first} <= {last}, sequence({first}, {last}, {_STEPS_PER_ARRAY}), NULL))",
    )
    sequence_expr = f"sequence(_piece, least(_piece + {_STEPS_PER_ARRAY - 1}, {last}))"
    return assign(chunks, **{output_column: f"explode({sequence_expr})"}).drop("_piece")
