"""Forecast error metrics and early stopping based on logged losses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wattloom.functions.numbers import is_finite
from wattloom.functions.sql import aggregate, assign, quoted
from wattloom.operators.series import row_axis, with_position, with_running_min


def error_aggregates(
    actual: str = "actual", predicted: str = "predicted"
) -> dict[str, str]:
    """Return SQL aggregates over non-null pairs, by metric name. ``r2`` is null when all actual values are equal."""
    error = f"({predicted} - {actual})"
    mse = f"avg({error} * {error})"
    variance = f"if(min({actual}) = max({actual}), 0D, var_pop({actual}))"
    return {
        "pairs": f"count({error})",
        "bias": f"avg({error})",
        "mae": f"avg(abs({error}))",
        "mse": mse,
        "label_variance": variance,
        "r2": f"1 - try_divide({mse}, {variance})",
    }


def forecast_errors(
    pairs: DataFrame, keys: Sequence[str], metrics: Sequence[str], **extra: str
) -> DataFrame:
    """Compute ``metrics`` from the ``actual`` and ``predicted`` columns, plus any ``extra`` aggregates, per key."""
    metric_exprs = error_aggregates()
    return aggregate(
        pairs, keys, **extra, **{metric: metric_exprs[metric] for metric in metrics}
    )


def stopping_points(losses: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find each training run's stop and best epochs from distinct rows of ``epoch``, ``val_loss`` and ``patience``.

    An epoch improves if its loss is finite and below all earlier losses. Training stops after ``patience``
    consecutive logged epochs without improvement, or otherwise at the last epoch.
    """
    numbered = with_position(losses, keys, row_axis("epoch"))
    candidate = f"if({is_finite('val_loss')}, struct(val_loss, position, epoch), NULL)"
    with_stop_flag = assign(
        with_running_min(numbered, keys, candidate, row_axis("epoch"), "best"),
        stopped="position - coalesce(best.position, -1) >= patience",
    )
    result_struct = "struct(patience, epoch AS stop_epoch, stopped, best.epoch AS best_epoch, best.val_loss AS best_val_loss)"
    result_expr = f"coalesce(min_by({result_struct}, if(stopped, epoch, NULL)), max_by({result_struct}, epoch))"
    return aggregate(with_stop_flag, keys, _verdict=result_expr).selectExpr(
        *map(quoted, keys), "_verdict.*"
    )
