"""Select forecasting features with Lasso and a random forest, fitted on the standard-scaled training rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import ALL_FEEDS, MARKET_KEYS, MARKET_TIME_KEYS, all_features
from wattloom.functions.sql import literal, quoted
from wattloom.models.linear import (
    LassoChoice,
    Moments,
    cross_validated_lasso,
    lasso,
    lasso_objective,
    least_squares,
    moments_by_group,
    penalty_grid,
)
from wattloom.models.regressors import Regressor, fit_forest
from wattloom.operators.folds import contiguous_folds
from wattloom.operators.metrics import forecast_errors
from wattloom.plans.training import EXPORT, IS_TEST, IS_TRAIN, TrainingSet, scaler_table
from wattloom.session import run_concurrently, create_small_dataframe
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import resolve_output_folder, working_tables
from wattloom.sources.store import StoredTable
from wattloom.sources.tables import digest, get_table_fingerprint


def ranks(scores: Mapping[str, float]) -> dict[str, int]:
    """Return each feature's 1-based rank by descending score, breaking ties by name."""
    return {
        feature: rank
        for rank, feature in enumerate(sorted(scores, key=lambda f: (-scores[f], f)), 1)
    }


@dataclass(frozen=True)
class LinearSelection:
    """A cross-validated Lasso fit (None with fewer rows than folds) and an OLS refit on its selected features."""

    features: Sequence[str]
    train: Moments
    choice: LassoChoice | None
    refit: Mapping[str, float]

    @classmethod
    def fit(cls, dataset: TrainingSet, settings: Settings) -> LinearSelection:
        train_df = dataset.model_rows().filter(IS_TRAIN)
        num_folds = settings.lasso_folds
        fold_expr = contiguous_folds(train_df, num_folds, "ts", "market_id")
        fold_moments = moments_by_group(
            train_df, dataset.features, "label", fold_expr, num_folds
        )
        train_moments = reduce(add, fold_moments)
        if train_moments.n < num_folds:
            return cls(dataset.features, train_moments, None, {})
        best_fit = cross_validated_lasso(fold_moments, settings.lasso_penalties)
        nonzero_mask = best_fit.weights != 0
        refit = {
            f: float(weight)
            for f, weight, keep in zip(
                dataset.features,
                least_squares(train_moments, nonzero_mask),
                nonzero_mask,
            )
            if keep
        }
        return cls(dataset.features, train_moments, best_fit, refit)

    @property
    def ranks(self) -> dict[str, int]:
        """Ranks of the selected features by the absolute value of their refitted coefficients."""
        return ranks({feature: abs(weight) for feature, weight in self.refit.items()})

    @property
    def train_mse(self) -> float | None:
        weights = np.array([self.refit.get(feature, 0.0) for feature in self.features])
        return float(self.train.mse(weights)) if self.train.n else None


def fit_price_forest(
    dataset: TrainingSet, settings: Settings
) -> tuple[Regressor, dict[str, float]]:
    """Fit a random forest on all features and return it with its feature importances."""
    forest, importances = fit_forest(
        dataset.model_rows().filter(IS_TRAIN),
        MARKET_KEYS,
        dataset.features,
        trees=settings.forest_trees,
        depth=settings.forest_depth,
        seed=settings.forest_seed,
    )
    return forest, dict(zip(dataset.features, importances))


def compare_selections(
    linear: LinearSelection, importances: Mapping[str, float], top_n: int
) -> list[dict]:
    """Return one record per feature, ``selected`` if in either model's top N. N is capped at the number Lasso keeps."""
    lasso_ranks = linear.ranks
    forest_ranks = ranks(importances)
    num_kept = len(linear.refit)
    return [
        {
            "feature": feature,
            "lasso_kept": feature in lasso_ranks,
            "refit_coefficient": linear.refit.get(feature),
            "lasso_rank": lasso_ranks.get(feature),
            "importance": importances[feature],
            "forest_rank": forest_ranks[feature],
            "common": feature in lasso_ranks and forest_ranks[feature] <= num_kept,
            "selected": min(
                lasso_ranks.get(feature, num_kept + 1), forest_ranks[feature]
            )
            <= min(top_n, num_kept),
        }
        for feature in linear.features
    ]


def _run_feature_selection(
    dataset: TrainingSet, settings: Settings
) -> tuple[LinearSelection, list[dict]]:
    linear, (_, importances) = run_concurrently(
        dataset.rows.sparkSession,
        lambda: LinearSelection.fit(dataset, settings),
        lambda: fit_price_forest(dataset, settings),
    )
    return linear, compare_selections(linear, importances, settings.top_features)


def select_features(dataset: TrainingSet, settings: Settings) -> list[str]:
    """Return the union of the top Lasso and random forest features."""
    return [
        record["feature"]
        for record in _run_feature_selection(dataset, settings)[1]
        if record["selected"]
    ]


def _selection_tag(spark: SparkSession, data_dir: str, settings: Settings) -> str:
    return digest(
        [get_table_fingerprint(spark, data_dir, feed.table) for feed in ALL_FEEDS],
        settings,
    )


def load_stored_selection(
    spark: SparkSession, data_dir: str, out_dir: str, settings: Settings
) -> list[str] | None:
    """Return the features :func:`feature_selection` selected in ``out_dir`` for these inputs and settings, or None."""
    table = StoredTable(spark, f"{out_dir}/feature_selection")
    if not table.exists() or not table.is_at(_selection_tag(spark, data_dir, settings)):
        return None
    selected = {row.feature for row in table.read().filter("selected").collect()}
    return [feature for feature in all_features(settings) if feature in selected]


@working_tables()
def lasso_path(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Lasso regularization path over decreasing penalties, showing the order in which features enter."""
    dataset = TrainingSet.build(spark, data_dir, settings, with_test=False)
    (train_moments,) = moments_by_group(
        dataset.model_rows().filter(IS_TRAIN), dataset.features, "label", "0", 1
    )
    records = []
    if train_moments.n:
        penalties = penalty_grid(train_moments, settings.lasso_penalties)
        weights = lasso(train_moments, penalties)
        objectives = lasso_objective(train_moments, weights, penalties)
        records = [
            {
                "step": step,
                "feature": feature,
                "alpha": alpha,
                "objective": objectives[step],
                "coefficient": weight,
            }
            for step, alpha in enumerate(penalties)
            for feature, weight in zip(dataset.features, weights[step])
        ]
    return create_small_dataframe(
        spark,
        records,
        "step int, feature string, alpha double, objective double, coefficient double",
    )


@working_tables()
def lasso_cv(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the Lasso penalty by cross-validation on time-contiguous folds, and report which features are selected."""
    linear = LinearSelection.fit(
        TrainingSet.build(spark, data_dir, settings, with_test=False), settings
    )
    records = []
    if best_fit := linear.choice:
        records = [
            {
                "feature": f,
                "alpha": best_fit.penalty,
                "cv_mse": best_fit.held_out_mse,
                "coefficient": w,
                "kept": w != 0,
            }
            for f, w in zip(linear.features, best_fit.weights.tolist())
        ]
    return create_small_dataframe(
        spark,
        records,
        "feature string, alpha double, cv_mse double, coefficient double, kept boolean",
    )


@working_tables()
def ols_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit OLS on the Lasso-selected features, rank them, and store the test year's scaled predictions."""
    dataset = TrainingSet.build(spark, data_dir, settings)
    linear = LinearSelection.fit(dataset, settings)
    terms = [
        "0D",
        *(
            f"{literal(weight)} * coalesce({quoted(f)}, 0)"
            for f, weight in linear.refit.items()
        ),
    ]
    test_df = dataset.scaled("standard").filter(IS_TEST)
    predictions = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/predictions/ols_refit"
    ).replace(
        test_df.selectExpr(
            *MARKET_TIME_KEYS, "label AS actual", f"{' + '.join(terms)} AS predicted"
        )
    )
    metrics = {
        "train_mse": linear.train_mse,
        "test_mse": forecast_errors(predictions, [], ["mse"]).first().mse,
    }
    lasso_ranks = linear.ranks
    records = [
        {
            "feature": f,
            "kept": f in lasso_ranks,
            "coefficient": linear.refit.get(f),
            "rank": lasso_ranks.get(f),
        }
        | {"top_ten": f in lasso_ranks and lasso_ranks[f] <= 10, **metrics}
        for f in dataset.features
    ]
    schema = "feature string, kept boolean, coefficient double, rank int, top_ten boolean, train_mse double, test_mse double"
    return create_small_dataframe(spark, records, schema)


@working_tables()
def forest_importance(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the features by their share of a random forest's decrease in squared error."""
    _, importances = fit_price_forest(
        TrainingSet.build(spark, data_dir, settings, with_test=False), settings
    )
    records = [
        {
            "feature": feature,
            "importance": importances[feature],
            "rank": rank,
            "top_fifteen": rank <= 15,
        }
        for feature, rank in ranks(importances).items()
    ]
    return create_small_dataframe(
        spark,
        records,
        "feature string, importance double, rank int, top_fifteen boolean",
    )


def compare_top_features(selection: DataFrame, top_n: int) -> DataFrame:
    """Join the top Lasso and random forest features on rank for side-by-side comparison."""
    lasso_top = selection.filter(f"lasso_rank <= {top_n}").selectExpr(
        "lasso_rank AS rank", "feature AS lasso"
    )
    return lasso_top.join(
        selection.selectExpr("forest_rank AS rank", "feature AS forest"), "rank"
    ).orderBy("rank")


@working_tables()
def feature_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Select forecasting features with Lasso and a random forest, and export them with each scaling method."""
    out_dir, tag = resolve_output_folder(spark, out_dir), _selection_tag(
        spark, data_dir, settings
    )
    dataset = TrainingSet.build(
        spark, data_dir, settings, save_to=scaler_table(spark, out_dir, EXPORT)
    )
    linear, records = _run_feature_selection(dataset, settings)
    selection = create_small_dataframe(
        spark,
        records,
        "feature string, lasso_kept boolean, refit_coefficient double, lasso_rank int, "
        "importance double, forest_rank int, common boolean, selected boolean",
    )
    counts = {
        flag: sum(record[flag] for record in records)
        for flag in ("lasso_kept", "common", "selected")
    }
    summary = create_small_dataframe(
        spark,
        [{"alpha": linear.choice and linear.choice.penalty, **counts}],
        "alpha double, lasso_kept int, common int, selected int",
    )
    comparison = compare_top_features(selection, settings.top_features)
    selected_dataset = dataset.narrowed(
        [record["feature"] for record in records if record["selected"]]
    )
    write_tasks = [
        lambda: StoredTable(spark, f"{out_dir}/reports/feature_selection").replace(
            summary
        ),
        lambda: StoredTable(spark, f"{out_dir}/reports/top_features").replace(
            comparison
        ),
        lambda: selected_dataset.export(out_dir),
    ]
    table = StoredTable(spark, f"{out_dir}/feature_selection")
    return table.replace(selection.coalesce(1), tag=tag, along_with=write_tasks)
