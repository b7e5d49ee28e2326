"""Deduplicate rows by key.

Deduplication uses aggregates, so duplicates are combined map-side before the shuffle. Time series have few duplicates
and many similar rows, so they are shuffled in compressed weekly batches instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from wattloom.functions.sql import aggregate, listed, select_columns, quoted
from wattloom.operators.groups import Columns, Groups, columns_of, in_order, integers
from wattloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

Keep = Literal["first", "last", "none"]


def _deduplicate_by_time(
    rows: pa.Table, time: str, order: Sequence[str], keep: Keep
) -> Columns:
    rows = in_order(rows, time, *order)
    _, first_indices, counts = np.unique(
        integers(rows[time]), return_index=True, return_counts=True
    )
    deduplicated = rows.take(
        first_indices + counts - 1 if keep == "last" else first_indices
    ).append_column("copies", pa.array(counts))
    return columns_of(
        deduplicated.filter(counts == 1) if keep == "none" else deduplicated
    )


def deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keep: Keep = "last",
    *,
    time: str | None = None,
    weeks: int = 1,
) -> DataFrame:
    """Return at most one row per key, with the key's input row count in ``copies``.

    ``first`` and ``last`` keep the entire first or last row by ``order``, including nulls. ``none`` drops all rows
    with a duplicate key. For time series, set ``time`` to the timestamp key to shuffle the rows in compressed
    batches that each span ``weeks`` weeks.
    """
    sort_columns = [
        *order,
        *(c for c in df.columns if c not in keys and c not in order),
    ]
    if keep not in ("first", "last", "none"):
        raise ValueError(f"keep must be 'first', 'last' or 'none', not {keep!r}")
    if time:
        fields = [
            *(df.schema[column] for column in (time, *sort_columns)),
            StructField("copies", LongType()),
        ]
        groups = Groups.by_week(df, keys, time, weeks=weeks)
        deduplicated = groups.apply(
            partial(_deduplicate_by_time, time=time, order=sort_columns, keep=keep),
            fields,
        )
    elif keep == "none":
        first_exprs = {column: f"first({quoted(column)})" for column in sort_columns}
        deduplicated = aggregate(df, keys, **first_exprs, copies="count(*)").filter(
            "copies = 1"
        )
    else:
        agg_function = "min" if keep == "first" else "max"
        aggregated = aggregate(
            df,
            keys,
            _row=f"{agg_function}(struct({listed(sort_columns)}))",
            copies="count(*)",
        )
        deduplicated = aggregated.selectExpr("*", "_row.*")
    return select_columns(deduplicated, *df.columns, "copies")


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    time: str | None = None,
    weeks: int = 1,
) -> DataFrame:
    """Return the last row for each key."""
    return deduplicate(df, keys, order, "last", time=time, weeks=weeks).drop("copies")
