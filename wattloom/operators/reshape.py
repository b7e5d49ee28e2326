"""Pivot, unpivot, union and join DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from wattloom.functions.sql import aggregate, listed, literal, select_columns, quoted
from wattloom.operators.groups import Columns, Groups, in_order, integers
from wattloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


def wide_column_name(measure: str, label: str) -> str:
    """Return the column name that :func:`pivot_wide` uses for a measure of a zone or station."""
    return f"{measure}_{label.lower()}"


def _duplicate_cell_message(by: str, label: str) -> str:
    return f"more than one row for {by} {label} at one key"


def _pivot_by_time(
    rows: pa.Table,
    time: str,
    by: str,
    labels: Sequence[str],
    measures: Sequence[str],
    latest_by: Sequence[str],
) -> Columns:
    _, first_idx, output_idx = np.unique(
        integers(rows[time]), return_index=True, return_inverse=True
    )
    pivoted = {time: rows[time].take(first_idx)}
    for label in labels:
        label_idx = np.flatnonzero(
            pc.equal(rows[by], label).fill_null(False).to_numpy()
        )
        source_idx = np.full(len(first_idx), -1)
        source_idx[output_idx[label_idx]] = label_idx
        if len(
            duplicate_idx := label_idx[
                np.bincount(output_idx[label_idx])[output_idx[label_idx]] > 1
            ]
        ):
            if not latest_by:
                raise ValueError(_duplicate_cell_message(by, label))
            duplicates = rows.take(duplicate_idx).append_column(
                "_row", pa.array(duplicate_idx)
            )
            sorted_idx = integers(
                in_order(duplicates, time, *latest_by, *measures)["_row"]
            )
            latest_idx = sorted_idx[np.diff(output_idx[sorted_idx], append=-1) != 0]
            source_idx[output_idx[latest_idx]] = latest_idx
        take_idx = pa.array(source_idx, mask=source_idx < 0)
        pivoted |= {
            wide_column_name(measure, label): rows[measure].take(take_idx)
            for measure in measures
        }
    return pivoted


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    by: str,
    labels: Sequence[str],
    measures: Sequence[str],
    *,
    latest_by: Sequence[str] = (),
    extra: Mapping[str, str] | None = None,
    time: str | None = None,
    weeks: int = 1,
) -> DataFrame:
    """Pivot to one row per key, with a column for each measure and label. Missing cells are null.

    With ``latest_by``, cells are deduplicated in the same shuffle as the pivot, taking all measures from the
    latest row. Without it, a duplicate cell fails the job. ``extra`` defines additional aggregates per key.
    For time series, ``time`` names the timestamp key; without ``extra``, rows are then shuffled in batches
    spanning ``weeks`` weeks.
    """
    if time and not extra:
        fields = [
            StructField(wide_column_name(m, label), df.schema[m].dataType)
            for m in measures
            for label in labels
        ]
        groups = Groups.by_week(
            select_columns(df, *keys, by, *latest_by, *measures),
            keys,
            time,
            weeks=weeks,
        )
        pivot_fn = partial(
            _pivot_by_time,
            time=time,
            by=by,
            labels=labels,
            measures=measures,
            latest_by=latest_by,
        )
        return select_columns(
            groups.apply(pivot_fn, [df.schema[time], *fields]),
            *keys,
            *(field.name for field in fields),
        )
    extra = extra or {}
    cell_exprs = {}
    for i, label in enumerate(labels):
        label_filter = f"FILTER (WHERE {quoted(by)} = {literal(label)})"
        latest_row_expr = (
            f"max(struct({listed([*latest_by, *measures])})) {label_filter}"
        )
        # Scalar aggregates allow hash aggregation, whereas max(struct) forces a sort.
        single_row_expr = f"struct({', '.join(f'max({quoted(m)}) {label_filter} AS {quoted(m)}' for m in measures)})"
        error_expr = f"raise_error({literal(_duplicate_cell_message(by, label))})"
        cell_exprs[f"_cell_{i}"] = (
            latest_row_expr
            if latest_by
            else f"if(count(*) {label_filter} > 1, {error_expr}, {single_row_expr})"
        )
    output_exprs = [
        f"_cell_{i}.{quoted(measure)} AS {quoted(wide_column_name(measure, label))}"
        for measure in measures
        for i, label in enumerate(labels)
    ]
    return aggregate(df, keys, **cell_exprs, **extra).selectExpr(
        *map(quoted, [*keys, *extra]), *output_exprs
    )


def unpivot(
    df: DataFrame,
    keys: Sequence[str],
    columns: Mapping[str, str],
    name: str,
    value: str,
) -> DataFrame:
    """Unpivot to one row per input row and column, keeping nulls. ``columns`` maps each label to its column."""
    stack_args = ", ".join(
        f"{literal(label)}, {quoted(column)}" for label, column in columns.items()
    )
    return df.selectExpr(
        *map(quoted, keys),
        f"stack({len(columns)}, {stack_args}) AS ({listed([name, value])})",
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def align(
    first: DataFrame,
    others: Iterable[DataFrame],
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Equi-join DataFrames on ``keys``: ``left`` keeps the rows of ``first``, ``full`` those of every input.

    No side is broadcast, because all grow with the data and size estimates miss the growth from
    resampling. ``left_semi`` keeps the rows of ``first`` that have a match in every other input.
    """
    return reduce(
        lambda joined, other: joined.join(other.hint("merge"), list(keys), how),
        others,
        first,
    )
