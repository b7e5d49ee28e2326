"""Tests for saved networks against reference sums computed explicitly over each kernel tap."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.compare import run_jobs_concurrently
from wattloom.feeds import core_features
from wattloom.models.networks import load_layers, misshapen_layers
from wattloom.plans.networks import (
    score_saved_network,
    separable_convolution,
    weekly_convolution,
)
from wattloom.settings import DEFAULTS
from wattloom.sources.tables import read_table

CHANNELS = core_features(DEFAULTS)


def read_saved_layers(
    data_dir: str, network: str
) -> list[tuple[np.ndarray, np.ndarray]]:
    units = (
        pq.read_table(f"{data_dir}/network_weights.parquet")
        .to_pandas()
        .sort_values("unit")
    )
    return [
        (np.stack(layer.weights), layer.bias.to_numpy())
        for _, layer in units[units.network == network].groupby("layer")
    ]


def shift_with_zero_padding(x: np.ndarray, by: int, axis: int = 0) -> np.ndarray:
    """Return ``x[i + by]`` for each index ``i`` along ``axis``, or 0 where that is out of bounds."""
    source_indices = np.arange(x.shape[axis]) + by
    in_bounds = (source_indices >= 0) & (source_indices < x.shape[axis])
    return x.take(source_indices, axis, mode="clip") * in_bounds.reshape(
        [-1] + [1] * (x.ndim - axis - 1)
    )


@pytest.fixture(scope="module")
def outputs(spark, tiny_dir):
    return run_jobs_concurrently(
        spark,
        [score_saved_network, separable_convolution, weekly_convolution],
        tiny_dir,
    )


def test_missing_weights_default_to_zero_and_are_reported(spark, tiny_dir):
    units = [
        ("dense", 1, 1, float("nan"), [1.0, None, float("inf"), 4.0, 5.0]),
        ("dense", 1, 4, 9.0, [9.0]),
    ]
    units += [("dense", 5, 0, 2.0, [3.0]), ("dense", 6, 0, 9.0, [9.0])]
    valid_df = read_table(spark, tiny_dir, "network_weights")
    malformed_df = spark.createDataFrame(units, valid_df.schema).unionByName(
        valid_df.where("layer = 2")
    )
    layers = load_layers(malformed_df, "dense")
    assert (
        layers[0].weights.tolist() == [[0] * 4, [1, 0, 0, 4], [0] * 4, [0] * 4]
        and not layers[0].bias.any()
    )
    assert (layers[4].weights.sum(), layers[4].bias[0]) == pytest.approx((3, 2))
    assert sorted(
        row.layer for row in misshapen_layers(malformed_df, "dense").collect()
    ) == [1, 3, 4, 5, 6]
    assert misshapen_layers(valid_df, "dense").isEmpty()
