"""Approximate nearest neighbour search with an LSH Forest.

Each tree is a sorted array of the vectors' hash codes, with one bit per random hyperplane. A query descends every tree
to its longest matching prefix. It then ascends all trees synchronously, one bit at a time, adding the vectors that
share the shorter prefix as candidates (Bawa et al., "LSH Forest", 2005). The ascent stops once any vector closer than
the current k-th result would have been found with the target probability (Aumüller et al., "PUFFINN", 2019). The recall
guarantee therefore holds for any distribution: the search stops early on clustered data and late on uniform data.

The forest is sharded, and most shards contain none of a query's neighbours. Using only its local k-th candidate, such
a shard would ascend almost to the root. The descent therefore runs first on all shards, and the global k-th distance
is used as the search radius that bounds each shard's ascent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from wattloom.llm.batches import ranges
from wattloom.sources.scratch import materialize

_HASH_BITS = 48
_RESULT_SCHEMA = "query_id long, vec_id long, distance double"
# Tolerance that keeps the vector defining a radius within it if another machine rounds its distance differently.
_RADIUS_SLACK = 1 + 1e-9


def compute_hash_codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Return hash codes of shape (trees, vectors), prefixed by tree index so one sorted array can hold the forest."""
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    packed = np.zeros((len(planes), len(vectors), 8), np.uint8)
    for tree, normals in zip(packed, planes):
        tree[:, : _HASH_BITS // 8] = np.packbits(scaled @ normals > 0, axis=1)
    return packed.view("<i8")[:, :, 0] | np.arange(len(planes))[:, None] << _HASH_BITS


class SearchResult(NamedTuple):
    """Nearest neighbour ids, their exact distances, and the number of candidates evaluated."""

    ids: np.ndarray
    distances: np.ndarray
    measured: int


class LSHForest:
    """LSH Forest index over one shard of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, planes: np.ndarray):
        self._ids, self._vectors = ids, vectors
        codes = compute_hash_codes(vectors, planes)
        self._rows = np.argsort(codes, axis=1).astype(np.int32).ravel()
        self._strings = np.sort(codes, axis=1).ravel()
        norms = np.linalg.norm(vectors, axis=1)
        self._norms = norms.min(), norms.max()

    def _longest_prefix(self, codes: np.ndarray) -> int:
        """Return the length in bits of the longest prefix the query shares with any vector in any tree."""
        positions = np.searchsorted(self._strings, codes)
        adjacent_codes = self._strings[
            np.clip([positions - 1, positions], 0, len(self._strings) - 1)
        ]
        return _HASH_BITS - int((adjacent_codes ^ codes).min()).bit_length()

    def _agreement(self, norm: float, radius: float) -> float:
        """Return a lower bound on the per-bit collision probability of a query and any shard vector within the radius."""
        other_norm = np.clip(np.sqrt(max(norm**2 - radius**2, 0)), *self._norms)
        return (
            1
            - np.arccos(
                np.clip(
                    (norm**2 + other_norm**2 - radius**2) / (2 * norm * other_norm),
                    -1,
                    1,
                )
            )
            / np.pi
        )

    def _ascend(
        self, codes: np.ndarray, seen: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each prefix length from the longest match down to 0, with the newly matched rows across all trees."""
        low = high = np.searchsorted(self._strings, codes)
        for depth in range(self._longest_prefix(codes), -1, -1):
            width = 1 << (_HASH_BITS - depth)
            new_low, new_high = np.searchsorted(
                self._strings, [codes & -width, (codes & -width) + width]
            )
            matched = np.zeros_like(seen)
            matched[
                self._rows[
                    ranges(
                        np.append(new_low, high),
                        np.append(low - new_low, new_high - high),
                    )
                ]
            ] = True
            yield depth, np.flatnonzero(matched & ~seen)
            low = new_low
            high = new_high
            seen = seen | matched

    def search(
        self,
        query_id: int,
        query: np.ndarray,
        codes: np.ndarray,
        k: int,
        recall: float,
        radius: float = np.inf,
    ) -> SearchResult:
        """Return the k nearest candidates within the radius, excluding the query's own id.

        Evaluates at least k candidates if the shard has that many. With a recall of 0, the ascent stops at that point.
        """
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        num_evaluated = 0
        norm = np.linalg.norm(query)
        for depth, new_rows in self._ascend(codes, self._ids == query_id):
            diffs = self._vectors[new_rows] - query
            new_distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
            in_radius = new_distances <= radius
            ids = np.append(ids, self._ids[new_rows[in_radius]])
            distances = np.append(distances, new_distances[in_radius])
            top_k = np.lexsort((ids, distances))[:k]
            ids = ids[top_k]
            distances = distances[top_k]
            num_evaluated = num_evaluated + len(new_rows)
            if len(ids) == k:
                radius = distances[-1]
            if (
                num_evaluated >= k
                and (1 - self._agreement(norm, radius) ** depth) ** len(codes)
                <= 1 - recall
            ):
                break
        return SearchResult(ids, distances, num_evaluated)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


@dataclass(frozen=True)
class _ShardSearcher:
    k: int
    recall: float
    trees: int
    seed: int

    def run(self, shard: pa.Table, block: pa.Table) -> pa.Table:
        """Index a shard and run a block of queries against it."""
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if shard.num_rows and block.num_rows:
            vectors = _to_matrix(shard)
            queries = _to_matrix(block)
            shape = self.trees, vectors.shape[1], _HASH_BITS
            planes = np.random.default_rng(self.seed).standard_normal(shape, np.float32)
            forest = LSHForest(shard["id"].to_numpy(), vectors, planes)
            query_arrays = (
                block["id"].to_numpy(),
                queries,
                compute_hash_codes(queries, planes).T,
                block["radius"].to_numpy(),
            )
            for query_id, query, codes, radius in zip(*query_arrays):
                ids, distances, _ = forest.search(
                    query_id, query, codes, self.k, self.recall, radius
                )
                results.append((np.full(len(ids), query_id), ids, distances))
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "distance"]
        )


def _select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and ``dimension`` for valid vectors, deduplicated by id."""
    vectors = rows.selectExpr(
        "bigint(vec_id) AS id", "cast(embedding AS array<double>) AS vector"
    )
    is_finite = forall("vector", lambda x: F.abs(x) < float("inf"))
    valid_vectors = vectors.filter(
        col("id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )
    return (
        valid_vectors.groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("dimension", size("vector"))
    )


def _hash_partition_id(parts: int) -> Column:
    return pmod(xxhash64("id"), lit(parts)).cast("int")


def _explode_partition_ids(parts: int) -> Column:
    return explode(sequence(lit(0), lit(parts - 1)))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    recall: float = 0.97,
    trees: int = 96,
    task_bytes: int = 32 << 20,
    seed: int = 0,
) -> DataFrame:
    """Find each query's k nearest vectors by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding`` columns. Returns ``query_id``, ``rank`` (1-based), ``vec_id`` and
    ``distance``. Each true neighbour is found with probability at least ``recall``. Distances are exact, ties go to
    the smaller id, and a query never matches its own id.

    Every vector is indexed. Vectors are hash-partitioned by id into shards and queries into blocks, which also spreads
    duplicate vectors across partitions. Each task processes one shard and one block, each about ``task_bytes`` in
    size including hash codes.

    Rows with a null id are ignored, as are vectors that are null, empty, all zero or contain non-finite values. If an
    id has several vectors, the lexicographically smallest is used. Only vectors of equal dimension are compared.
    """
    if k < 1 or trees < 1 or not 0 < recall < 1:
        raise ValueError(
            "k and trees must be positive, and recall must lie between 0 and 1"
        )

    def estimate_partitions(rows: DataFrame) -> int:
        total_bytes = rows.agg(F.sum(8 * array_size("embedding") + 16 * trees)).first()[
            0
        ]
        return max(ceil((total_bytes or 0) / task_bytes), 1)

    num_shards = estimate_partitions(vectors)
    num_blocks = estimate_partitions(queries)
    group_keys = ["dimension", "shard", "block"]
    vectors = materialize(_select_valid_vectors(vectors), "vectors")
    queries = materialize(_select_valid_vectors(queries), "queries")
    shards = vectors.withColumn("shard", _hash_partition_id(num_shards)).withColumn(
        "block", _explode_partition_ids(num_blocks)
    )

    def search_top_k(query_df: DataFrame, searcher: _ShardSearcher) -> DataFrame:
        blocks = query_df.withColumn(
            "block", _hash_partition_id(num_blocks)
        ).withColumn("shard", _explode_partition_ids(num_shards))
        candidates = (
            shards.groupBy(group_keys)
            .cogroup(blocks.groupBy(group_keys))
            .applyInArrow(lambda a, b: searcher.run(a, b), _RESULT_SCHEMA)
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "vec_id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), "vec_id", "distance"
        ).filter(col("rank") <= k)

    first_pass = search_top_k(
        queries.withColumn("radius", lit(np.inf)), _ShardSearcher(k, 0, trees, seed)
    )
    radius = (col("distance") * _RADIUS_SLACK).alias("radius")
    radii = materialize(
        first_pass.filter(col("rank") == k).select(col("query_id").alias("id"), radius),
        "radii",
    )
    return search_top_k(
        queries.join(radii, "id", "left").fillna(np.inf, "radius"),
        _ShardSearcher(k, recall, trees, seed),
    )
