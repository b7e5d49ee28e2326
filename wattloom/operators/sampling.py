"""Array-based sampling and interpolation of a series."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa

from wattloom.session import pickle_module_by_value

pickle_module_by_value(__name__)


class SamplingStrategy(NamedTuple):
    """The fill method between points, and whether the first and last values extend beyond the series' bounds."""

    method: Literal["exact", "forward", "backward", "linear"]
    leading: bool = False
    trailing: bool = False


def sample(
    points: np.ndarray,
    columns: Sequence[pa.ChunkedArray],
    targets: np.ndarray,
    how: SamplingStrategy,
) -> list[pa.Array]:
    """Sample columns at ``targets``. Each column has one nullable value per point, and ``points`` must be ascending."""
    if not len(points):
        return [pa.nulls(len(targets), column.type) for column in columns]
    insertion_idx = np.searchsorted(points, targets, "right")
    prev_idx = np.maximum(insertion_idx - 1, 0)
    next_idx = np.minimum(insertion_idx, len(points) - 1)
    is_between = (prev_idx != next_idx) & (points[prev_idx] != targets)
    is_missing = (targets < points[0]) & (not how.leading) | (targets > points[-1]) & (
        not how.trailing
    )
    is_missing |= is_between & (how.method == "exact")
    source_idx = (
        np.where(is_between, next_idx, prev_idx)
        if how.method == "backward"
        else prev_idx
    )
    interp_idx = np.flatnonzero(is_between & (how.method == "linear"))
    left = prev_idx[interp_idx]
    right = next_idx[interp_idx]
    weights = (targets[interp_idx] - points[left]) / (points[right] - points[left])
    sampled = []
    for column in columns:
        source_values = column.to_numpy()
        source_is_null = column.is_null().to_numpy()
        values = source_values[source_idx]
        null_mask = is_missing | source_is_null[source_idx]
        values[interp_idx] = (
            source_values[left] + (source_values[right] - source_values[left]) * weights
        )
        null_mask[interp_idx] |= source_is_null[right]
        sampled.append(pa.array(values, mask=null_mask))
    return sampled
