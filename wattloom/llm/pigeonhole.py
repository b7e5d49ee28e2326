"""Exact Hamming distance self-join of 64-bit fingerprints using the generalised pigeonhole principle.

Partition the bits into m parts and assign each a radius of at least -1, with the radii summing to
``distance - m + 1``. Any two fingerprints within the distance are then within the radius of at least one part (Qin et
al., "GPH: Similarity Search in Hamming Space", 2018). Radii are chosen per fingerprint to minimise its estimated
candidate count; a radius of -1 skips a part where its value is frequent. Correlated bits are grouped into the same
part, so selectivity varies across a fingerprint's parts.

A bucket is keyed by a bit ``mask`` and the ``value`` of the masked bits. A fingerprint is marked ``indexed`` in its
own bucket for every part, and ``probing`` in all buckets within its radii.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bool_or, col, collect_list, when

from wattloom.llm.batches import (
    lengths_to_parent_indices,
    ranges,
    runs,
    sum_over_batches,
)
from wattloom.llm.components import spanning_stars
from wattloom.llm.frames import union_all
from wattloom.sources.scratch import materialize

BITS = 64

_ENTRY_SCHEMA = (
    "mask long, value long, fingerprint long, indexed boolean, probing boolean"
)
_HISTOGRAM_BITS = 12
# Each probe shuffles a row, which costs as much as several comparisons.
_PROBE_COST = 4
_COMPARISONS_PER_BATCH = 1 << 20


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def _build_bitmask(bits: Iterable[int]) -> np.int64:
    return np.uint64(sum(1 << int(bit) for bit in bits)).astype(np.int64)


def group_correlated_bits(correlation: np.ndarray, parts: int) -> list[np.ndarray]:
    """Greedily group correlated bits into near-equal parts, seeding each with the most correlated unassigned bit."""
    abs_correlation = np.abs(correlation) * (1 - np.eye(len(correlation)))
    unassigned = list(range(len(abs_correlation)))
    groups = []
    for chunk in np.array_split(unassigned, parts):
        group = [
            unassigned.pop(
                abs_correlation[np.ix_(unassigned, unassigned)].max(axis=0).argmax()
            )
        ]
        while len(group) < len(chunk):
            group.append(
                unassigned.pop(
                    abs_correlation[np.ix_(group, unassigned)].sum(axis=0).argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_radii(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost radii, of shape (parts, fingerprints), given ``costs[part, radius + 1, fingerprint]``.

    Uses dynamic programming over a total budget of ``distance + 1``, of which each part consumes ``radius + 1``.
    ``min_costs[b]`` is the minimum cost of allocating a budget of b to the parts processed so far.
    """
    _, num_budgets, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for cost in costs[1:]:
        options = [
            min_costs[budget::-1] + cost[: budget + 1] for budget in range(num_budgets)
        ]
        choices.append(np.array([option.argmin(axis=0) for option in options]))
        min_costs = np.array([option.min(axis=0) for option in options])
    remaining = np.full(num_fingerprints, num_budgets - 1)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[remaining, np.arange(num_fingerprints)])
        remaining = remaining - allocations[-1]
    return np.array([remaining, *reversed(allocations)]) - 1


def _histogram_bin_indices(bits: np.ndarray, chunk: np.ndarray) -> np.ndarray:
    return bits[:, chunk] @ (1 << np.arange(len(chunk)))


def _split_part(part: np.ndarray) -> list[np.ndarray]:
    """Split a part's bits into chunks small enough for a full histogram."""
    return np.array_split(part, ceil(len(part) / _HISTOGRAM_BITS))


def _fractions_by_distance(histogram: np.ndarray, distance: int) -> np.ndarray:
    """Convert a normalised histogram to ``[d, bin]``, the fraction of fingerprints exactly d bits from each bin."""
    fractions = np.vstack([histogram, np.zeros((distance, len(histogram)))])
    for bit in range(_HISTOGRAM_BITS):
        fractions[1:] += fractions[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return fractions


@dataclass(frozen=True)
class PartitionLayout:
    """The bit partitioning and, for each chunk of each part, the fraction of fingerprints by distance from a value."""

    distance: int
    count: int
    parts: list[np.ndarray]
    shares: list[list[np.ndarray]]

    def radii(self, fingerprints: np.ndarray) -> np.ndarray:
        """Allocate radii from estimated candidate counts, assuming the chunks of a part are independent."""
        bits = unpack_bits(fingerprints)
        distances = range(self.distance + 1)
        costs = np.zeros((len(self.parts), self.distance + 2, len(fingerprints)))
        for cost, part, fractions in zip(costs, self.parts, self.shares):
            joint, *marginals = (
                table[:, _histogram_bin_indices(bits, chunk)]
                for table, chunk in zip(fractions, _split_part(part))
            )
            for marginal in marginals:
                joint = np.array(
                    [(joint[d::-1] * marginal[: d + 1]).sum(axis=0) for d in distances]
                )
            probe_counts = np.array([[comb(len(part), d)] for d in distances])
            cost[1:] = np.cumsum(
                self.count * joint + _PROBE_COST * probe_counts, axis=0
            )
        return allocate_radii(costs)

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            for part, radii in zip(self.parts, self.radii(fingerprints)):
                for num_flips in range(radii.max(initial=0) + 1):
                    rows = np.flatnonzero((radii >= num_flips) | (num_flips == 0))
                    for flipped in combinations(part, num_flips):
                        yield pa.record_batch(
                            {
                                "mask": np.full(len(rows), _build_bitmask(part)),
                                "value": fingerprints[rows] & _build_bitmask(part)
                                ^ _build_bitmask(flipped),
                                "fingerprint": fingerprints[rows],
                                "indexed": np.full(len(rows), num_flips == 0),
                                "probing": radii[rows] >= 0,
                            }
                        )


def plan_layout(
    fingerprints: DataFrame, distance: int, parts: int | None = None
) -> PartitionLayout:
    """Plan the bit partitioning in two passes over all fingerprints: bit correlations, then per-part histograms."""

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        bits = np.column_stack(
            [unpack_bits(batch["fingerprint"].to_numpy()), np.ones(batch.num_rows)]
        )
        return (bits.T @ bits).ravel()

    sums = sum_over_batches(fingerprints, compute_gram_matrix, (BITS + 1) ** 2).reshape(
        BITS + 1, -1
    )
    count = max(int(sums[-1, -1]), 1)
    means = sums[-1, :-1] / count
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    correlation = (sums[:-1, :-1] / count - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    # Keep parts wide enough that a bucket holds at most about 16 unrelated fingerprints.
    parts = parts or min(
        distance + 1, max(2, BITS // max((count // 16).bit_length(), 1))
    )
    groups = group_correlated_bits(correlation, parts)
    chunks = [chunk for group in groups for chunk in _split_part(group)]
    num_bins = 1 << _HISTOGRAM_BITS

    def compute_histograms(batch: pa.RecordBatch) -> np.ndarray:
        bits = unpack_bits(batch["fingerprint"].to_numpy())
        return np.concatenate(
            [
                np.bincount(_histogram_bin_indices(bits, chunk), minlength=num_bins)
                for chunk in chunks
            ]
        )

    histograms = iter(
        sum_over_batches(
            fingerprints, compute_histograms, len(chunks) * num_bins
        ).reshape(-1, num_bins)
        / count
    )
    fractions = [
        [_fractions_by_distance(next(histograms), distance) for _ in _split_part(group)]
        for group in groups
    ]
    return PartitionLayout(distance, count, groups, fractions)


def _split_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Split each bucket's unmasked bits into ``distance + 1`` parts; matching pairs must agree on at least one."""
    for batch in batches:
        masks = batch["mask"].to_numpy()
        for mask in np.unique(masks):
            members = batch.filter(masks == mask)
            for part in np.array_split(
                np.flatnonzero(unpack_bits(np.array([~mask]))), distance + 1
            ):
                values = members["value"].to_numpy() | members[
                    "fingerprint"
                ].to_numpy() & _build_bitmask(part)
                extended_masks = np.full(len(values), mask | _build_bitmask(part))
                yield pa.record_batch(
                    [extended_masks, values, *members.columns[2:]], members.schema.names
                )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each bucket's probes with its indexed fingerprints and emit a spanning forest of the matches."""
    for batch in batches:
        probes = batch["probes"].flatten().to_numpy()
        indexed = batch["indexed"].values.to_numpy()
        bucket_indices = lengths_to_parent_indices(
            batch["probes"].value_lengths().to_numpy()
        )
        starts = batch["indexed"].offsets.to_numpy()[bucket_indices]
        counts = batch["indexed"].value_lengths().to_numpy()[bucket_indices]
        for rows in runs(counts, _COMPARISONS_PER_BATCH):
            left = np.repeat(probes[rows], counts[rows])
            right = indexed[ranges(starts[rows], counts[rows])]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= distance
            yield pa.record_batch(
                list(spanning_stars(left[is_match], right[is_match])),
                ["node", "parent"],
            )


def hamming_links(
    fingerprints: DataFrame,
    distance: int,
    *,
    parts: int | None = None,
    bucket_size: int = 4096,
) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within the Hamming distance.

    Buckets with more than ``bucket_size`` entries are repeatedly split on their unmasked bits. This terminates because
    k unmasked bits allow only 2^k distinct fingerprints, so bucket size is bounded without losing any edges.
    """
    if not 0 <= distance < 16:
        raise ValueError(f"the distance must be from 0 to 15 bits, not {distance}")
    fingerprints = fingerprints.select("fingerprint")
    entries = fingerprints.mapInArrow(
        plan_layout(fingerprints, distance, parts).entries, _ENTRY_SCHEMA
    )
    bucket_keys, finalized = ["mask", "value"], []
    can_split = BITS - bit_count("mask") > max(distance, bucket_size.bit_length() - 1)
    while True:
        sizes = entries.groupBy(bucket_keys).agg(
            F.count("*").alias("size"),
            (bool_or("indexed") & bool_or("probing")).alias("probed"),
        )
        is_oversized = ((col("size") > bucket_size) & can_split).alias("crowded")
        candidate_buckets = materialize(
            sizes.filter("size > 1 AND probed").select(*bucket_keys, is_oversized),
            "buckets",
        )
        entries = materialize(entries.join(candidate_buckets, bucket_keys), "entries")
        finalized.append(entries.filter("NOT crowded"))
        if candidate_buckets.filter("crowded").isEmpty():
            break
        split = partial(_split_buckets, distance=distance)
        entries = (
            entries.filter("crowded").drop("crowded").mapInArrow(split, _ENTRY_SCHEMA)
        )

    members = (
        union_all(finalized)
        .groupBy(bucket_keys)
        .agg(
            collect_list(when(col("probing"), col("fingerprint"))).alias("probes"),
            collect_list(when(col("indexed"), col("fingerprint"))).alias("indexed"),
        )
    )
    return members.mapInArrow(
        partial(_verify_candidates, distance=distance), "node long, parent long"
    )
