"""Split a corpus into shards of near-equal byte size with a histogram sort, using only DataFrame functions.

The sort key has a text hash in its high bits and an id hash in its low bits. This randomises the corpus order and keeps
identical texts adjacent, while still allowing a boundary to split a large group of duplicates. Each pass over a narrow
table of keys and sizes computes the exact cumulative bytes at candidate boundaries (probes), and adds finer probes
wherever a splitter is still outside the tolerance. The text itself is shuffled only once.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    get,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

from wattloom.llm.frames import let, unique_column_name
from wattloom.sources.scratch import materialize, working_tables

ROW_OVERHEAD = 16

_TEXT_BITS, _ID_BITS = 40, 22
_PROBES_PER_SPLITTER = 64


class _HistogramBin(NamedTuple):
    """Statistics for the rows between two probes: minimum key, maximum key, row count and total bytes."""

    low: int
    high: int
    rows: int
    size: int


class _ShardPartition(NamedTuple):
    """A partition of a shard, sorted by one task: its minimum key, its shard id and the slot of its first row."""

    low: int
    shard: int
    slot: int


def _sort_key(seed: int) -> Column:
    text_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), 64 - _TEXT_BITS)
    return shiftleft(text_hash, _ID_BITS) + shiftrightunsigned(
        xxhash64(lit(seed), "doc_id"), 64 - _ID_BITS
    )


def _array_literal(values: Sequence[int]) -> Column:
    """Build an array literal from a single string to avoid a JVM call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")


def _search_sorted(key: Column, boundaries: Sequence[int]) -> Column:
    """Count the sorted boundaries that are less than or equal to ``key``, using binary search."""
    boundary_array = _array_literal([0, *boundaries])
    steps = _array_literal(
        [1 << power for power in range(len(boundaries).bit_length(), -1, -1)]
    )

    def binary_search(value: Column) -> Column:
        return aggregate(
            steps.cast("array<int>"),
            lit(0),
            lambda index, step: when(
                get(boundary_array, index + step) <= value, index + step
            ).otherwise(index),
        )

    return let(key, binary_search)


def _histogram(keys: DataFrame, probes: Sequence[int]) -> list[_HistogramBin]:
    """Return the non-empty bins between the probes, in key order."""
    grouped = keys.groupBy(_search_sorted(col("key"), probes).alias("cell"))
    rows = (
        grouped.agg(F.min("key"), F.max("key"), F.count("*"), F.sum("size"))
        .drop("cell")
        .collect()
    )
    return sorted(_HistogramBin(*row) for row in rows)


def _generate_probes(bin_: _HistogramBin, count: int) -> set[int]:
    """Return evenly spaced probes that split a bin. Identical texts are split only if the bin has no other text."""
    alignment = 1 if bin_.low >> _ID_BITS == bin_.high >> _ID_BITS else 1 << _ID_BITS
    return {
        (bin_.low + (bin_.high - bin_.low) * step // count) // alignment * alignment
        for step in range(1, count + 1)
    }


def _cumulative_bytes(
    bins: Sequence[_HistogramBin], shards: int
) -> tuple[list[int], list[float]]:
    """Return the cumulative bytes at each bin boundary and the target byte offset of each splitter."""
    offsets = [0, *accumulate(bin_.size for bin_ in bins)]
    return offsets, [offsets[-1] * shard / shards for shard in range(1, shards)]


def _refine_histogram(
    keys: DataFrame, shards: int, tolerance: float, task_bytes: int
) -> list[_HistogramBin]:
    """Split bins until every splitter has a boundary within tolerance and every bin fits in ``task_bytes``.

    A bin with a single key cannot be split further.
    """
    bins = _histogram(keys, [])
    while True:
        offsets, targets = _cumulative_bytes(bins, shards)
        tolerance_bytes = tolerance * offsets[-1] / shards
        probes = set()
        for bin_, start in zip(bins, offsets):
            num_unresolved = bisect_left(
                targets, start + bin_.size - tolerance_bytes
            ) - bisect_right(targets, start + tolerance_bytes)
            num_probes = max(
                num_unresolved * _PROBES_PER_SPLITTER,
                3 * ((bin_.size - 1) // task_bytes),
            )
            if bin_.low < bin_.high:
                probes |= _generate_probes(bin_, num_probes)
        if not probes:
            return bins
        bins = _histogram(keys, sorted(probes | {bin_.low for bin_ in bins}))


def _plan_partitions(
    bins: Sequence[_HistogramBin], shards: int, task_bytes: int
) -> list[_ShardPartition]:
    """Assign each bin to the shard containing its byte midpoint, and merge adjacent bins up to ``task_bytes``."""
    offsets, targets = _cumulative_bytes(bins, shards)
    partitions = []
    partition_bytes = 0
    next_slots = [0] * shards
    for bin_, start in zip(bins, offsets):
        shard = bisect_right(targets, start + bin_.size / 2)
        if (
            not partitions
            or partitions[-1].shard != shard
            or partition_bytes + bin_.size > task_bytes
        ):
            partitions.append(_ShardPartition(bin_.low, shard, next_slots[shard]))
            partition_bytes = 0
        partition_bytes += bin_.size
        next_slots[shard] += bin_.rows
    return partitions or [_ShardPartition(0, 0, 0)]


def assign_shards(
    documents: DataFrame,
    shards: int,
    *,
    tolerance: float = 0.001,
    task_bytes: int = 1 << 30,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 16), ``shard`` (zero-based) and ``slot`` (zero-based row index in the shard).

    Each splitter is within ``tolerance`` (a fraction of the shard size) of its target offset, or otherwise at the
    nearest row boundary, so a text larger than a shard can leave a shard empty. Rows with the same id and text get
    consecutive slots in the same shard. Null text counts as zero bytes, and a null id is hashed like any other.

    No task sorts much more than ``task_bytes``, because the histogram also gives each partition's row offset within
    its shard. Only a few values per task and splitter are collected to the driver. The result does not depend on the
    input partitioning.
    """
    if shards < 1 or task_bytes < 1 or tolerance < 0:
        raise ValueError(
            "shards and task_bytes must be positive, and the tolerance must not be negative"
        )
    size = coalesce(octet_length("text"), lit(0)).cast("long") + ROW_OVERHEAD
    with working_tables():
        keys = materialize(
            documents.select(_sort_key(seed).alias("key"), size.alias("size")),
            "shard-keys",
        )
        lower_bounds, shard_ids, first_slots = zip(
            *_plan_partitions(
                _refine_histogram(keys, shards, tolerance, task_bytes),
                shards,
                task_bytes,
            )
        )

    key_col = unique_column_name(documents, "key")
    partition_col = unique_column_name(documents, "piece")
    window = Window.partitionBy(partition_col).orderBy(key_col, "doc_id", "text")
    return (
        documents.withColumn(key_col, _sort_key(seed))
        .withColumn(partition_col, _search_sorted(col(key_col), lower_bounds[1:]))
        .repartitionById(len(lower_bounds), partition_col)
        .withColumn("size", size)
        .withColumn("shard", _array_literal(shard_ids)[col(partition_col)].cast("int"))
        .withColumn(
            "slot",
            _array_literal(first_slots)[col(partition_col)]
            + row_number().over(window)
            - 1,
        )
        .drop(key_col, partition_col)
    )


def write_shards(documents: DataFrame, path: str, shards: int, **options) -> None:
    """Write the output of :func:`assign_shards` to a new path as Parquet, partitioned by shard.

    Rows within each file are sorted by slot.
    """
    sharded = assign_shards(documents, shards, **options)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
