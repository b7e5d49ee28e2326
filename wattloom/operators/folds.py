"""Cross-validation folds that are contiguous in time."""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame

from wattloom.functions.sql import aggregate, assign, literal, select_columns, quoted
from wattloom.operators.series import number_rows


def contiguous_folds(df: DataFrame, num_folds: int, time: str, tiebreaker: str) -> str:
    """Return a SQL expression assigning rows to equal-sized folds, ordered by ``time`` and the integer ``tiebreaker``.

    Remainder rows go to the first folds. To avoid a global sort, daily row counts locate the days on which
    folds begin, and only the rows on those days are numbered.
    """
    rows = assign(select_columns(df, time, tiebreaker), _day=f"date({quoted(time)})")
    daily_counts = sorted(aggregate(rows, ["_day"], size="count(*)").collect())
    day_offsets = [0, *accumulate(day.size for day in daily_counts)]
    fold_size, remainder = divmod(day_offsets[-1], num_folds)
    boundaries = []
    for start in (
        fold * fold_size + min(fold, remainder) for fold in range(1, num_folds)
    ):
        if start < day_offsets[-1]:
            day_index = bisect_right(day_offsets, start) - 1
            boundaries.append(
                (
                    f"_day = DATE '{daily_counts[day_index]['_day']}'",
                    start - day_offsets[day_index],
                )
            )
    if not boundaries:
        return "0"
    numbered = number_rows(
        rows.filter(" OR ".join(day_filter for day_filter, _ in boundaries)),
        ["_day"],
        time,
        [tiebreaker],
    )
    boundary_rows = numbered.filter(
        " OR ".join(
            f"({day_filter} AND position = {position})"
            for day_filter, position in boundaries
        )
    ).collect()
    time_expr = quoted(time)
    tiebreaker_expr = quoted(tiebreaker)
    return " + ".join(
        f"int({time_expr} > {literal(row[time])} OR ({time_expr} = {literal(row[time])} AND {tiebreaker_expr} >= {literal(row[tiebreaker])}))"
        for row in boundary_rows
    )
