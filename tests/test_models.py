"""Model tests against naive reference calculations and synthetic data with known signals."""

import numpy as np
import pandas as pd
import pytest

from tests.compare import defined, run_jobs_concurrently, stored
from wattloom.feeds import all_features
from wattloom.plans.selection import feature_selection, lasso_cv, lasso_path, ols_refit
from wattloom.plans.training import load_training_set
from wattloom.settings import DEFAULTS, Settings

FEATURES = all_features(DEFAULTS)


@pytest.fixture(scope="module")
def design(tiny_dir):
    """Standard-scaled (features, labels) arrays for the train split, in fold order, and the test split."""
    df = (
        defined("scaled_rows", tiny_dir)
        .to_pandas()
        .query("scaling == 'standard'")
        .sort_values(["ts", "market_id"])
    )
    split_dfs = (df[df.split == split] for split in ("train", "test"))
    return [
        (split_df[FEATURES].fillna(0).to_numpy(), split_df.label.to_numpy())
        for split_df in split_dfs
    ]


@pytest.fixture(scope="module")
def out_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("selection")


@pytest.fixture(scope="module")
def results(spark, tiny_dir, out_dir) -> dict[str, pd.DataFrame]:
    jobs = [lasso_path, lasso_cv, ols_refit, feature_selection]
    return run_jobs_concurrently(
        spark, jobs, tiny_dir, out_dir=str(out_dir), settings=Settings(forest_trees=10)
    )


def assert_lasso_optimum(
    x: np.ndarray, y: np.ndarray, weights: np.ndarray, alpha: float
) -> None:
    negative_gradient = x.T @ (y - x @ weights) / len(y)
    assert np.abs(negative_gradient).max() <= alpha * 1.001
    assert negative_gradient[weights != 0] == pytest.approx(
        alpha * np.sign(weights[weights != 0]), rel=0.01
    )


def test_selects_union_of_top_lasso_and_forest_features(spark, results, out_dir):
    table = results["feature_selection"]
    num_lasso_features = table.lasso_kept.sum()
    top_k = min(10, num_lasso_features)
    assert top_k and table.importance.sum() == pytest.approx(1)
    assert list(table.selected) == list(
        (table.lasso_rank <= top_k) | (table.forest_rank <= top_k)
    )
    assert list(table.common) == list(
        table.lasso_kept & (table.forest_rank <= num_lasso_features)
    )
    assert load_training_set(spark, str(out_dir), "both").columns[4:] == list(
        table.feature[table.selected]
    )
    assert (
        stored(spark, out_dir / "reports/feature_selection").first().common
        == table.common.sum()
    )
    top_features = (
        stored(spark, out_dir / "reports/top_features").orderBy("rank").toPandas()
    )
    assert list(top_features.lasso) == list(
        table.sort_values("lasso_rank").feature[:top_k]
    )
    assert list(top_features.forest) == list(
        table.sort_values("forest_rank").feature[:top_k]
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic data whose label is nonlinear in one feature, plus an uninformative feature and a constant one."""
    signal, uninformative, noise = np.random.default_rng(1).normal(size=(3, 3000))
    columns = {
        "signal": signal,
        "useless": uninformative,
        "constant": 1.0,
        "label": np.abs(signal) + noise / 4,
    }
    times = pd.date_range("2017-01-01", periods=3000, freq="5min")
    return spark.createDataFrame(
        pd.DataFrame(columns).assign(ts=times, validation=np.arange(3000) >= 2400)
    )


def held_out_mse(model, rows) -> float:
    return (
        model.predict(rows.where("validation"))
        .selectExpr("avg(pow(predicted - label, 2))")
        .first()[0]
    )
