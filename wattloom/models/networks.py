"""Run inference with pretrained networks. Spark sends whole windows to each task, and NumPy runs the forward pass."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wattloom.functions.numbers import finite_or_null
from wattloom.functions.sql import aggregate, literal
from wattloom.session import (
    set_arrow_byte_limit,
    pickle_module_by_value,
    create_small_dataframe,
)

pickle_module_by_value(__name__)

# Layer shapes for each network, as (units, weights per unit).
LAYER_SHAPES = {
    "dense": ((4, 4), (256, 4), (128, 256), (64, 128), (1, 64)),
    "conv1d": ((4, 36), (32, 4), (32, 36), (32, 32)),
    "conv2d": ((16, 2 * 36 * 4), (16, 2 * 3 * 16)),
}
_POOL_SIZE = 12


class Layer(NamedTuple):
    weights: np.ndarray
    bias: np.ndarray


def _expected_shapes(weights_df: DataFrame, network: str) -> DataFrame:
    shapes = [
        {"layer": i, "units": units, "inputs": inputs}
        for i, (units, inputs) in enumerate(LAYER_SHAPES[network], 1)
    ]
    return create_small_dataframe(
        weights_df.sparkSession, shapes, "layer int, units int, inputs int"
    )


def misshapen_layers(weights_df: DataFrame, network: str) -> DataFrame:
    """Return the layers of a saved network that are missing, unexpected, or have the wrong shape."""
    actual_shapes = aggregate(
        weights_df.filter(f"network = {literal(network)}"),
        ["layer"],
        saved_units="count(DISTINCT unit)",
        first_unit="min(unit)",
        last_unit="max(unit)",
        fewest_weights="min(size(weights))",
        most_weights="max(size(weights))",
    )
    units_match = "saved_units = units AND first_unit = 0 AND last_unit = units - 1"
    shapes_match = (
        f"{units_match} AND fewest_weights = inputs AND most_weights = inputs"
    )
    return (
        _expected_shapes(weights_df, network)
        .join(actual_shapes, "layer", "full")
        .filter(f"({shapes_match}) IS NOT TRUE")
    )


def load_layers(weights_df: DataFrame, network: str) -> list[Layer]:
    """Load a network's layers in their expected shapes. Missing values default to 0; extras are never collected."""
    units_df = (
        weights_df.filter(f"network = {literal(network)}")
        .join(_expected_shapes(weights_df, network), "layer")
        .filter("unit >= 0 AND unit < units")
        .selectExpr(
            "layer",
            "unit",
            f"coalesce({finite_or_null('bias')}, 0) AS bias",
            f"transform(slice(weights, 1, inputs), weight -> coalesce({finite_or_null('weight')}, 0)) AS weights",
        )
        .dropDuplicates(["layer", "unit"])
    )
    layers = [
        Layer(np.zeros(shape), np.zeros(shape[0])) for shape in LAYER_SHAPES[network]
    ]
    for row in units_df.collect():
        layers[row.layer - 1].weights[row.unit, : len(row.weights)] = row.weights
        layers[row.layer - 1].bias[row.unit] = row.bias
    return layers


def _max_pool(x: np.ndarray, *pool_sizes: int) -> np.ndarray:
    """Apply max pooling over the leading axes, dropping incomplete pooling windows."""
    for axis, size in enumerate(pool_sizes):
        num_windows = x.shape[axis] // size
        trimmed = x.take(range(num_windows * size), axis)
        x = trimmed.reshape(
            *x.shape[:axis], num_windows, size, *x.shape[axis + 1 :]
        ).max(axis=axis + 1)
    return x


def _extract_patches(x: np.ndarray, *kernel_shape: int) -> np.ndarray:
    """Extract kernel-sized patches along the leading axes with "same" zero padding. Any extra padding goes last."""
    padded = np.pad(
        x, [((size - 1) // 2, size // 2) for size in kernel_shape] + [(0, 0)]
    )
    return sliding_window_view(
        padded, kernel_shape, axis=tuple(range(len(kernel_shape)))
    )


def dense(x: np.ndarray, layers: Sequence[Layer]) -> np.ndarray:
    """Apply ReLU hidden layers and a linear output layer to a [row][input] array, returning one value per row."""
    for weights, bias in layers[:-1]:
        x = np.maximum(x @ weights.T + bias, 0)
    return x @ layers[-1].weights[0] + layers[-1].bias[0]


def separable_convolutions(x: np.ndarray, layers: Sequence[Layer]) -> np.ndarray:
    """Apply depthwise separable convolutions to a [step][channel] array, each followed by max pooling."""
    for depthwise, pointwise in zip(layers[::2], layers[1::2]):
        convolved = (
            np.einsum(
                "tck,ck->tc",
                _extract_patches(x, depthwise.weights.shape[1]),
                depthwise.weights,
            )
            + depthwise.bias
        )
        x = _max_pool(convolved @ pointwise.weights.T + pointwise.bias, _POOL_SIZE)
    return x


def weekly_convolutions(x: np.ndarray, layers: Sequence[Layer]) -> np.ndarray:
    """Apply 2D convolutions with ReLU and max pooling to a [week][slot][channel] array.

    Each kernel spans two weeks. The last pooling step also pools over pairs of weeks.
    """
    for (weights, bias), week_pool_size in zip(layers, (1, 2)):
        kernels = weights.reshape(len(bias), 2, -1, x.shape[-1])
        convolved = np.tensordot(
            _extract_patches(x, *kernels.shape[1:3]),
            kernels,
            axes=((3, 4, 2), (1, 2, 3)),
        )
        x = _max_pool(np.maximum(convolved + bias, 0), week_pool_size, _POOL_SIZE)
    return x


def _to_tensor(column: pa.Array, shape: Sequence[int]) -> np.ndarray:
    """Convert a column of equally shaped nested arrays to one NumPy array, replacing nulls with 0."""
    for _ in shape:
        column = column.flatten()
    return column.fill_null(0.0).to_numpy().reshape(-1, *shape)


def score_rows(
    rows: DataFrame, layers: Sequence[Layer], output_column: str
) -> DataFrame:
    """Replace each row's input array ``x`` with the dense network's prediction."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output = dense(_to_tensor(batch["x"], layers[0].weights.shape[1:]), layers)
            yield batch.drop_columns("x").append_column(output_column, pa.array(output))

    return rows.mapInArrow(
        predict_batches,
        StructType(list(rows.drop("x").schema)).add(output_column, "double"),
    )


def map_windows(
    windows: DataFrame,
    shape: Sequence[int],
    network: Callable[[np.ndarray], np.ndarray],
    axes: Sequence[str],
) -> DataFrame:
    """Run a network on each window's ``x``, returning one row per output element with its indices and ``value``."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.drop_columns("x")
            for i in range(batch.num_rows):
                output = network(_to_tensor(batch["x"].slice(i, 1), shape)[0])
                indices = np.indices(output.shape, dtype=np.int32).reshape(
                    len(axes), -1
                )
                columns = [
                    *keys.take(np.full(output.size, i)).columns,
                    *indices,
                    output.ravel(),
                ]
                yield pa.record_batch(
                    columns, names=[*keys.schema.names, *axes, "value"]
                )

    schema = StructType(list(windows.drop("x").schema))
    for axis in axes:
        schema.add(axis, "integer")
    set_arrow_byte_limit(windows.sparkSession)
    return windows.mapInArrow(predict_batches, schema.add("value", "double"))
