"""Standard, min-max and chained scaling. Every stage maps x to (x - shift) / scale.

MLlib's scalers are avoided: they use the sample standard deviation, map a constant column to 0.5 and can't skip nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattloom.functions.sql import assign, literal, select_columns, quoted
from wattloom.operators.statistics import summarize_columns

SCALINGS = {
    "standard": ("standard",),
    "minmax": ("minmax",),
    "both": ("standard", "after_standard"),
}
"""The stages of each scaling method, in the order they are applied."""

_SCALER_AGGREGATES = {
    "n": "count(value)",
    "mean": "avg(value)",
    "deviation": "stddev_pop(value)",
    "low": "min(value)",
    "high": "max(value)",
}


def fit_scaler_stages(
    train_df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Fit all stages in one pass, returning ``n``, ``shift`` and ``scale`` per key, ``stage`` and ``feature``.

    Nulls are skipped. A constant column gets scale 1; an empty or all-null column gets null shift and scale.
    """
    stats = assign(
        summarize_columns(train_df, keys, columns, _SCALER_AGGREGATES),
        mean="if(low = high, low, mean)",
        deviation="if(low = high OR deviation = 0, 1D, deviation)",
    )
    stages_expr = """stack(3,
        'standard', mean, deviation,
        'minmax', low, if(low = high, 1D, high - low),
        'after_standard', (low - mean) / deviation, if(low = high, 1D, (high - low) / deviation)
    ) AS (stage, shift, scale)"""
    fitted = stats.selectExpr("*", stages_expr)
    return select_columns(fitted, *keys, "stage", "feature", "n", "shift", "scale")


class ScalerStage(NamedTuple):
    n: int
    shift: float | None
    scale: float | None


@dataclass(frozen=True)
class Scalers:
    """Scaler stages fitted without grouping keys, inlined as SQL literals. Holds three small records per column."""

    stages: Mapping[tuple[str, str], ScalerStage]

    @classmethod
    def from_table(cls, fitted: DataFrame) -> Scalers:
        return cls(
            {
                (row.stage, row.feature): ScalerStage(row.n, row.shift, row.scale)
                for row in fitted.collect()
            }
        )

    def count(self, feature: str) -> int:
        """Return the number of non-null values that the feature was fitted on."""
        return self.stages["standard", feature].n

    def _chain(self, scaling: str, feature: str) -> list[ScalerStage]:
        return [self.stages[stage, feature] for stage in SCALINGS[scaling]]

    def scaled(self, scaling: str, feature: str, fill_with_mean: bool = False) -> str:
        """Return SQL that scales a feature. If fitted on no values, it yields null, or 0 with ``fill_with_mean``."""
        if not self.count(feature):
            return "0D" if fill_with_mean else "double(NULL)"
        sql = quoted(feature)
        if fill_with_mean:
            sql = f"coalesce({sql}, {literal(self.stages['standard', feature].shift)})"
        for stage in self._chain(scaling, feature):
            sql = f"(({sql} - {literal(stage.shift)}) / {literal(stage.scale)})"
        return sql

    def scaled_mean(self, scaling: str, feature: str) -> float:
        """Return a feature's fitted mean in scaled units, or 0 if it was fitted on no values."""
        if not self.count(feature):
            return 0.0
        mean = self.stages["standard", feature].shift
        for stage in self._chain(scaling, feature):
            mean = (mean - stage.shift) / stage.scale
        return mean

    def unscaled(self, scaling: str, feature: str, value_expr: str) -> str:
        """Return SQL that converts a scaled value to the feature's original units, inverting the last stage first."""
        if not self.count(feature):
            return "double(NULL)"
        for stage in reversed(self._chain(scaling, feature)):
            value_expr = (
                f"({value_expr} * {literal(stage.scale)} + {literal(stage.shift)})"
            )
        return value_expr

    def apply(
        self,
        df: DataFrame,
        scaling: str,
        columns: Sequence[str],
        fill_with_mean: bool = False,
    ) -> DataFrame:
        """Replace the columns with their scaled values. Values outside the fitted range are not clipped."""
        return assign(
            df,
            **{
                column: self.scaled(scaling, column, fill_with_mean)
                for column in columns
            },
        )

    def undo(self, df: DataFrame, scaling: str, columns: Sequence[str]) -> DataFrame:
        """Invert :meth:`apply`, restoring the columns to their original units."""
        return assign(
            df,
            **{
                column: self.unscaled(scaling, column, quoted(column))
                for column in columns
            },
        )


def inverse_transform_sql(value_expr: str, stages_expr: str) -> str:
    """Return SQL that inverts the stages in an ``array<struct<shift, scale>>`` expression, last stage first."""
    return f"aggregate(reverse({stages_expr}), {value_expr}, (scaled, stage) -> scaled * stage.scale + stage.shift)"
