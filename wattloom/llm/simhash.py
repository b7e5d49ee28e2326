"""Near-duplicate detection with SimHash: group documents connected by a small Hamming distance between fingerprints."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from wattloom.llm.batches import map_texts
from wattloom.llm.components import connected_components
from wattloom.llm.frames import (
    broadcast_if_small,
    document_key,
    join_by_document,
    unique_column_name,
)
from wattloom.llm.pigeonhole import BITS, unpack_bits, hamming_links
from wattloom.sources.scratch import materialize, working_tables

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42
_HASHES_PER_BATCH = 1 << 16


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(BITS, np.uint32)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bit_counts += unpack_bits(hashes[start : start + _HASHES_PER_BATCH]).sum(
            axis=0, dtype=np.uint32
        )
    return (
        np.packbits(bit_counts > len(hashes) // 2, bitorder="little")
        .view(np.int64)
        .item()
    )


def simhash(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's SimHash fingerprint: the bits set in more than half of its word shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts. Text with fewer than
    ``shingle_words`` words forms a single shingle, and text with no words has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "value": [
                _fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        }

    return map_texts(compute_fingerprints, "value long")["value"]


def _assign_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and representative (``leader``, its group's minimum key)."""
    with working_tables() as materialize_output:
        fingerprints = documents.select(
            document_key().alias("document"),
            simhash(shingle_words).alias("fingerprint"),
        )
        fingerprints = materialize_output(fingerprints, "fingerprints")
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("document").alias("first")),
            "distinct",
        )
        components = connected_components(
            hamming_links(distinct_fingerprints, max_distance)
        ).withColumnRenamed("node", "fingerprint")
        members = distinct_fingerprints.join(
            components, "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
        representatives = materialize(
            members.groupBy("root").agg(F.min("first").alias("leader")), "leaders"
        )
        return fingerprints.join(
            materialize_output(
                members.join(representatives, "root").select("fingerprint", "leader"),
                "groups",
            ),
            "fingerprint",
        )


def near_duplicate_groups(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each input row's ``doc_id``, ``fingerprint`` and ``component_id`` (its connected component's minimum id).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. They are deduplicated before the
    join, and all texts with no words form one group. Null ids sort first.
    """
    return _assign_representatives(documents, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each group from :func:`near_duplicate_groups`, preserving all columns.

    Ties on id are broken by text hash. Among rows with the same id and text, an arbitrary one is kept.
    """
    key_counts = (
        _assign_representatives(documents, shingle_words, max_distance)
        .groupBy("document", (col("document") == col("leader")).alias("leads"))
        .count()
    )
    duplicates = materialize(key_counts.filter("NOT leads OR count > 1"), "surplus")
    duplicate_keys, representative_keys = (
        broadcast_if_small(df.select("document"), 2)
        for df in (duplicates, duplicates.filter("leads"))
    )
    unique_representatives = join_by_document(documents, duplicate_keys, "left_anti")
    repeated_representatives = join_by_document(
        documents, representative_keys, "left_semi"
    )
    key_col = unique_column_name(documents, "document")
    return unique_representatives.unionByName(
        repeated_representatives.withColumn(key_col, document_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
