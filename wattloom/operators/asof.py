"""Backward as-of join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.sql import assign, select_columns, quoted
from wattloom.functions.times import from_micros
from wattloom.operators.series import BEFORE, Axis, find_neighbours, time_axis


def join_as_of(
    left: DataFrame, right: DataFrame, keys: Sequence[str], value: str, time: str = "ts"
) -> DataFrame:
    """Join each left row to the latest non-null right ``value`` at or before its timestamp, with no lookback limit.

    The matched timestamp is returned as ``<value>_<time>``. Both sides are unioned into one ordered series, which
    avoids generating candidate row pairs.
    """
    right_values = assign(
        select_columns(right, *keys, time, value).dropna(subset=[value]), _asks="0"
    )
    combined = assign(left, _asks="1").unionByName(
        right_values, allowMissingColumns=True
    )
    axis = time_axis(time)
    neighbours = find_neighbours(
        combined,
        keys,
        [value],
        Axis(f"2 * {axis.sql} + _asks", 2 * axis.chunk),
        sides=[BEFORE],
    )
    matched = neighbours.before[value]
    return neighbours.rows.filter("_asks = 1").selectExpr(
        *map(quoted, left.columns),
        f"{from_micros(f'{matched.at} div 2')} AS {quoted(f'{value}_{time}')}",
        f"{matched.value} AS {quoted(value)}",
    )
