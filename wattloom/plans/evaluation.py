"""Evaluate external training runs from their logged losses and saved outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.numbers import is_finite
from wattloom.functions.sql import aggregate, assign, literal, select_columns
from wattloom.operators.metrics import forecast_errors, stopping_points
from wattloom.operators.scaling import inverse_transform_sql
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import materialize
from wattloom.sources.tables import read_table

SAMPLE_KEYS = ("run_id", "sample_no")


def early_stopping(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each training run's early stopping epoch and the best epoch to restore weights from."""
    losses = read_table(spark, data_dir, "epoch_losses").dropDuplicates(
        ["run_id", "epoch"]
    )
    runs = read_table(spark, data_dir, "model_runs").select("run_id", "patience")
    logs = assign(
        losses.join(runs, "run_id", "left"),
        patience=f"if(patience >= 1, patience, {settings.patience})",
    )
    return stopping_points(materialize(logs.drop("loss"), "logs"), ["run_id"])


def build_prediction_pairs(
    outputs: DataFrame, runs: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row per run, sample and ``step`` with a finite label and prediction, in price units.

    Samples are deduplicated, and runs with incomplete label scalers are excluded. Supports streaming input.
    """
    has_valid_scalers = f"forall(label_scalers, stage -> {is_finite('stage.shift')} AND {is_finite('stage.scale')})"
    samples = outputs.dropDuplicates(list(SAMPLE_KEYS)).join(
        runs.filter(has_valid_scalers), "run_id"
    )
    steps = samples.selectExpr(
        "*", "posexplode(arrays_zip(y_true, y_pred)) AS (step, pair)"
    )
    return steps.filter(
        f"{is_finite('pair.y_true')} AND {is_finite('pair.y_pred')}"
    ).selectExpr(
        *SAMPLE_KEYS,
        "step",
        f"first_ts + {literal(settings.step)} * step AS ts",
        f"{inverse_transform_sql('pair.y_true', 'label_scalers')} AS actual",
        f"{inverse_transform_sql('pair.y_pred', 'label_scalers')} AS predicted",
        "sweep_id",
        "network",
        "scaling",
    )


def _read_prediction_pairs(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return build_prediction_pairs(
        read_table(spark, data_dir, "run_outputs"),
        read_table(spark, data_dir, "model_runs"),
        settings,
    )


def actual_vs_predicted(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Explode saved outputs into actual and predicted prices for plotting, with each run's actual price range."""
    pairs = select_columns(
        _read_prediction_pairs(spark, data_dir, settings),
        *SAMPLE_KEYS,
        "step",
        "ts",
        "actual",
        "predicted",
    )
    ranges = aggregate(
        pairs, ["run_id"], actual_min="min(actual)", actual_max="max(actual)"
    )
    return pairs.join(materialize(ranges, "ranges"), "run_id")


def regression_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute MAE, MSE and R2 in price units for every saved run, and flag each sweep's lowest-MSE run."""
    run_keys = ["run_id", "sweep_id", "network", "scaling"]
    pairs = _read_prediction_pairs(spark, data_dir, settings)
    scores = materialize(
        forecast_errors(pairs, run_keys, ["pairs", "mae", "mse", "r2"]), "scores"
    )
    best_runs = aggregate(scores, ["sweep_id"], best="min(struct(mse, run_id)).run_id")
    return scores.join(best_runs, "sweep_id").selectExpr(
        *scores.columns, "run_id = best AS best_in_sweep"
    )


def error_by_horizon(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute forecast error metrics by network, scaling method and horizon step."""
    return forecast_errors(
        _read_prediction_pairs(spark, data_dir, settings),
        ["network", "scaling", "step"],
        ["pairs", "bias", "mae", "mse"],
        runs="count(DISTINCT run_id)",
    )
