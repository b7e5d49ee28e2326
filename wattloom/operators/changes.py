"""Compute the row-level changes between two snapshots of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, StructField

from wattloom.functions.sql import listed, select_columns, quoted
from wattloom.operators.groups import Columns, Groups, columns_of, in_order
from wattloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

DELETED = "_deleted"


def _null_safe_equal(new: pa.ChunkedArray, old: pa.ChunkedArray) -> pa.ChunkedArray:
    """Compare two arrays using Spark's null-safe equality semantics, where NaN also equals NaN."""
    equal = pc.or_(
        pc.equal(new, old), pc.and_(pc.not_equal(new, new), pc.not_equal(old, old))
    )
    return pc.coalesce(equal, pc.and_(new.is_null(), old.is_null()))


def _diff_by_time(
    new: pa.Table,
    old: pa.Table,
    time: str,
    values: Sequence[str],
    keep_old: Sequence[str],
) -> Columns:
    left, right = (
        pa.table({"at": t[time], side: np.arange(len(t))})
        for side, t in (("new", new), ("old", old))
    )
    joined = in_order(
        left.join(right, "at", join_type="full outer", use_threads=False), "at"
    )
    new, old = new.take(joined["new"]), old.take(joined["old"])
    is_deleted = joined["new"].is_null()
    is_inserted = joined["old"].is_null()
    is_changed = pc.or_(is_deleted, is_inserted)
    for column in values:
        is_changed = pc.or_(
            is_changed, pc.invert(_null_safe_equal(new[column], old[column]))
        )
    columns = {
        c: new[c] if c in values else pc.if_else(is_deleted, old[c], new[c])
        for c in new.column_names
    }
    columns |= {
        column: pc.if_else(is_inserted, new[column], old[column]) for column in keep_old
    }
    return columns_of(pa.table({**columns, DELETED: is_deleted}).filter(is_changed))


def compute_changes(
    new: DataFrame,
    old: DataFrame,
    keys: Sequence[str],
    keep_old: Sequence[str] = (),
    *,
    time: str | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes that turn ``old`` into ``new``. Deletes have ``DELETED`` set.

    Columns in ``keep_old`` are not compared and retain their old values on update. For time series without nested
    columns, set ``time`` to the timestamp key to shuffle the rows in compressed weekly batches.
    """
    values = [
        column
        for column in new.columns
        if column not in keys and column not in keep_old
    ]
    if time:
        fields = [
            *(f for f in new.schema if f.name == time or f.name not in keys),
            StructField(DELETED, BooleanType()),
        ]
        weekly_groups = Groups.by_week(
            new, keys, time, select_columns(old, *new.columns)
        )
        changes = weekly_groups.apply(
            partial(_diff_by_time, time=time, values=values, keep_old=keep_old), fields
        )
        return select_columns(changes, *new.columns, DELETED)

    def nest_values(df: DataFrame, side: str) -> DataFrame:
        keep_old_exprs = [
            f"{quoted(column)} AS {quoted(side + column)}" for column in keep_old
        ]
        return df.selectExpr(
            *map(quoted, keys), f"struct({listed(values)}) AS {side}", *keep_old_exprs
        )

    def build_output_expr(column: str) -> str:
        if column in keep_old:
            return f"if(_old IS NULL, {quoted('_new' + column)}, {quoted('_old' + column)}) AS {quoted(column)}"
        return quoted(column) if column in keys else f"_new.{quoted(column)}"

    joined = nest_values(new, "_new").join(
        nest_values(old, "_old").hint("merge"), list(keys), "full"
    )
    return joined.filter("NOT (_new <=> _old)").selectExpr(
        *map(build_output_expr, new.columns), f"_new IS NULL AS {DELETED}"
    )
