"""Summary statistics for numeric columns, with exact or approximate quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattloom.functions.sql import (
    aggregate,
    assign,
    listed,
    literal,
    select_columns,
    quoted,
)
from wattloom.operators.groups import Columns, apply_to_parts
from wattloom.session import pickle_module_by_value
from wattloom.sources.scratch import materialize

pickle_module_by_value(__name__)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Dropping these low bits from a double gives its histogram bin ID. Bins are about 1% wide at any scale.
_FINE_BITS = 46
# Spark reads thousands of rows per batch, so limit the number of values stored in each row.
_MAX_VALUES_PER_PARTIAL = 1024
_PARTIAL_STATS_SCHEMA = """_column int, _n bigint, _mean double, _squares double, _low double, _high double,
    _values array<double>, _counts array<int>, _bins array<struct<_bin: int, _count: int, _first: int, _size: int>>"""


def _unpivot_values(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per value. One narrow aggregation is much faster than hundreds of per-column aggregates."""
    return df.selectExpr(
        *map(quoted, keys), f"posexplode(array({listed(columns)})) AS (_column, value)"
    )


def _with_feature_name(summary: DataFrame, columns: Sequence[str]) -> DataFrame:
    return assign(
        summary, feature=f"array({', '.join(map(literal, columns))})[_column]"
    )


def _summarize_value_counts(values: np.ndarray, counts: np.ndarray) -> dict:
    """Build a partial aggregate, with moments and histogram bins, from distinct ascending values and their counts."""
    bin_ids = (np.abs(values).view(np.int64) >> _FINE_BITS) * np.where(
        values < 0, -1, 1
    )
    bin_ids, bin_starts, bin_sizes = np.unique(
        bin_ids, return_index=True, return_counts=True
    )
    bins = {
        "_bin": bin_ids,
        "_count": np.add.reduceat(counts, bin_starts),
        "_first": bin_starts + 1,
        "_size": bin_sizes,
    }
    mean = counts @ values / max(counts.sum(), 1)
    return {
        "_n": counts.sum(),
        "_mean": mean,
        "_squares": counts @ (values - mean) ** 2,
        "_low": values[0] if len(values) else None,
        "_high": values[-1] if len(values) else None,
        "_values": values,
        "_counts": counts,
        "_bins": pa.StructArray.from_arrays(list(bins.values()), list(bins)),
    }


def _compute_partial_stats(rows: pa.Table) -> Columns:
    """Compute one or more partial aggregates per column, including empty and all-null columns."""
    partial_stats = []
    for column_idx, column in enumerate(rows.columns):
        values, counts = np.unique(
            column.drop_null().to_numpy() + 0.0, return_counts=True
        )
        for start in range(0, max(len(values), 1), _MAX_VALUES_PER_PARTIAL):
            batch = slice(start, start + _MAX_VALUES_PER_PARTIAL)
            partial_stats.append(
                {
                    "_column": column_idx,
                    **_summarize_value_counts(values[batch], counts[batch]),
                }
            )
    columns = {
        name: [stats[name] for stats in partial_stats] for name in partial_stats[0]
    }
    offsets = np.cumsum([0, *map(len, columns["_bins"])])
    return columns | {
        "_bins": pa.ListArray.from_arrays(offsets, pa.concat_arrays(columns["_bins"]))
    }


def describe(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    quantiles: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact interpolated quantiles per key and column (``feature``).

    Values are cast to double and must be finite or null. Spark's ``percentile`` holds a whole group in one task.
    To avoid that, the input is scanned once and each task materializes its value counts. A fine-grained histogram
    then identifies the bins that contain a quantile, and only the values in those bins are ranked.
    """
    group_keys = [*keys, "_column"]
    values = df.selectExpr(
        *map(quoted, keys),
        *(f"double({quoted(c)}) AS _value_{i}" for i, c in enumerate(columns)),
    )
    partial_stats = materialize(
        apply_to_parts(
            values,
            keys,
            _compute_partial_stats,
            StructType.fromDDL(_PARTIAL_STATS_SCHEMA),
        ),
        "tallies",
        series=True,
    )
    over_clause = f"OVER (PARTITION BY {listed(group_keys)})"
    moments = aggregate(
        assign(
            partial_stats,
            mean=f"try_divide(sum(_n * _mean) {over_clause}, sum(_n) {over_clause})",
        ),
        group_keys,
        n="sum(_n)",
        mean="if(min(_low) = max(_high), min(_low), max(mean))",
        std="""CASE WHEN sum(_n) < 2 THEN NULL WHEN min(_low) = max(_high) THEN 0D
                    ELSE sqrt(sum(_squares + _n * pow(_mean - mean, 2)) / (sum(_n) - 1)) END""",
        minimum="min(_low)",
        maximum="max(_high)",
    )
    summary = moments.join(
        _compute_quantiles(partial_stats, group_keys, quantiles), group_keys, "left"
    )
    return select_columns(
        _with_feature_name(summary, columns),
        *keys,
        "feature",
        "n",
        "mean",
        "std",
        "minimum",
        *quantiles,
        "maximum",
    )


def _build_histogram(partial_stats: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    repartitioned = select_columns(partial_stats, *group_keys, "_bins").repartition(
        *map(quoted, group_keys)
    )
    bins = aggregate(
        repartitioned.selectExpr("*", "inline(_bins)"),
        [*group_keys, "_bin"],
        _count="sum(_count)",
    )
    partition_clause = f"PARTITION BY {listed(group_keys)}"
    return assign(
        bins,
        n=f"sum(_count) OVER ({partition_clause})",
        _below=f"sum(_count) OVER ({partition_clause} ORDER BY _bin) - _count",
    )


def _compute_quantiles(
    partial_stats: DataFrame, group_keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    def contains_rank(rank: str) -> str:
        return f"({rank} >= _below AND {rank} < _below + _count)"

    rank_exprs = {
        name: f"({literal(float(q))} * (n - 1))" for name, q in quantiles.items()
    }
    bin_predicate = " OR ".join(
        contains_rank(f"{rounding}({rank_expr})")
        for rank_expr in rank_exprs.values()
        for rounding in ("floor", "ceil")
    )
    bin_keys = [*group_keys, "_bin"]
    quantile_bins = _build_histogram(partial_stats, group_keys).filter(bin_predicate)
    bins_by_group = materialize(
        aggregate(
            quantile_bins, group_keys, _wanted="collect_list(struct(_bin, n, _below))"
        ),
        "ranges",
    )
    joined = partial_stats.join(bins_by_group, group_keys).selectExpr(
        "*", "inline(_wanted)"
    )
    with_bin_range = assign(
        joined, _range="get(_bins, int(array_position(_bins._bin, _bin)) - 1)"
    )
    values_expr, counts_expr = (
        f"slice({name}, _range._first, _range._size)" for name in ("_values", "_counts")
    )
    exploded = with_bin_range.selectExpr(
        "*", f"inline(arrays_zip({values_expr}, {counts_expr})) AS (value, _count)"
    )
    value_counts = aggregate(
        exploded, [*bin_keys, "n", "_below", "value"], _count="sum(_count)"
    )
    ranked = assign(
        value_counts,
        _below=f"_below + sum(_count) OVER (PARTITION BY {listed(bin_keys)} ORDER BY value) - _count",
    )
    quantile_exprs = {}
    for name, rank_expr in rank_exprs.items():
        lower, upper = (
            f"max(if({contains_rank(f'{rounding}({rank_expr})')}, value, NULL))"
            for rounding in ("floor", "ceil")
        )
        quantile_exprs[name] = (
            f"{lower} + ({upper} - {lower}) * max({rank_expr} - floor({rank_expr}))"
        )
    return aggregate(ranked, group_keys, **quantile_exprs)


def approximate_summary_exprs(
    value_expr: str, quantiles: Mapping[str, float] = QUARTILES, accuracy: int = 5000
) -> dict[str, str]:
    """Return single-pass aggregates that approximate :func:`describe`. Quantile rank error is at most n / accuracy."""
    probabilities = ", ".join(literal(float(q)) for q in quantiles.values())
    percentiles_expr = (
        f"percentile_approx({value_expr}, array({probabilities}), {accuracy})"
    )
    return {
        "n": f"count({value_expr})",
        "mean": f"avg({value_expr})",
        "std": f"stddev_samp({value_expr})",
        "minimum": f"min({value_expr})",
        **{name: f"{percentiles_expr}[{i}]" for i, name in enumerate(quantiles)},
        "maximum": f"max({value_expr})",
    }


def summarize_columns(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    agg_exprs: Mapping[str, str],
) -> DataFrame:
    """Apply named aggregates of ``value`` in one pass, returning one row per key and column (``feature``)."""
    unpivoted = _unpivot_values(df, keys, columns)
    if not keys:
        # Add one null per column so that every column appears in the result even if the input is empty.
        unpivoted = unpivoted.union(
            df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
                "int(id)", "double(NULL)"
            )
        )
    return select_columns(
        _with_feature_name(
            aggregate(unpivoted, [*keys, "_column"], **agg_exprs), columns
        ),
        *keys,
        "feature",
        *agg_exprs,
    )
