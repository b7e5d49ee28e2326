"""Report queries that run each corpus operator with production settings on the full tables in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding), each stored as ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from wattloom.llm.bpe import Vocabulary, encode_and_decode
from wattloom.llm.decontamination import find_benchmark_matches
from wattloom.llm.hidden_markov import fit_hidden_markov, score_likelihood
from wattloom.llm.language import fit_language_profiles, identify_language
from wattloom.llm.line_dedup import remove_duplicate_lines
from wattloom.llm.neighbours import nearest_neighbours
from wattloom.llm.quality import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from wattloom.llm.secret_scan import (
    common_words,
    find_candidates,
    fit_secret_forest,
    label_by_heuristics,
    score_candidates,
)
from wattloom.llm.sharding import assign_shards
from wattloom.llm.simhash import near_duplicate_groups
from wattloom.sources.scratch import materialize

SHARDS = 40
VOCABULARY_FILE = "word_bpe_49k.json"

# DuckDB SQL equivalent of benchmark_overlap, using a brute-force join on every n-gram of every document.
BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
        UNION SELECT 'item', item_id, text FROM benchmark)
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, size, unnest(list_transform(range(1, len(words) - size + 2),
        lambda i: {'place': i, 'phrase': array_to_string(words[i:i + size - 1], ' ')}), recursive := true)
    FROM texts JOIN sizes ON kind = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT d.id AS doc_id, i.id AS item_id, d.size, d.place, d.place - i.place AS diagonal,
        d.place - row_number() OVER (PARTITION BY d.id, i.id, d.place - i.place ORDER BY d.place) AS run
    FROM windows d JOIN windows i USING (phrase) WHERE d.kind = 'document' AND i.kind = 'item'
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit
    FROM (SELECT doc_id, unnest(range(place, place + size)) AS word FROM hits) GROUP BY doc_id
), items AS (
    SELECT doc_id, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids, max(length) AS longest_match
    FROM (SELECT doc_id, item_id, count(*) + size - 1 AS length FROM hits GROUP BY doc_id, item_id, size, diagonal, run)
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, covered.n_hit IS NOT NULL AS contaminated,
    coalesce(longest_match, 0) AS longest_match
FROM texts LEFT JOIN covered ON covered.doc_id = id LEFT JOIN items ON items.doc_id = id
WHERE kind = 'document'
"""


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(num_folds: int = 5, fold: int = 0) -> Column:
    """Flag documents in the fold excluded from training. Folds are assigned by the CRC-32 of the id as a string."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the production vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def train_quality_model(documents: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labels in ``data_dir``, excluding the 20% holdout set."""
    return fit_quality_model(
        documents,
        read_corpus_table(documents.sparkSession, data_dir, "labels").filter(
            ~held_out()
        ),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, whether it passes the threshold, and its number of bad lines."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return score_quality(documents, train_quality_model(documents, data_dir)).select(
        "doc_id",
        held_out(),
        col("quality").alias("score"),
        (col("quality") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        size("line_quality").alias("n_lines"),
        size(F.filter("line_quality", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in 40 size-balanced shards, with a checksum of its text after the shuffle."""
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        "size",
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the 20% holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_language(
        documents, fit_language_profiles(documents.filter(~held_out()))
    )
    return predictions.select(
        "doc_id",
        held_out(),
        col("language").alias("lang_pred"),
        col("confidence").alias("score"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate secret's position and random forest prediction. Values are reported only as hashes.

    The dataset has no reviewed findings, so the model is trained on heuristic labels, excluding the 20% holdout set.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    candidates = materialize(find_candidates(documents), "candidates")
    forest = fit_secret_forest(
        label_by_heuristics(candidates.filter(~held_out())), common_words(documents)
    )
    return score_candidates(candidates, forest).select(
        "doc_id",
        held_out(),
        "start",
        length("value").alias("length"),
        sha2("value", 256).alias("value_sha256"),
        "score",
        "is_secret",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 100 == 0)
    ).withColumnRenamed("distance", "score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: matched word count, matched items and longest verbatim match."""
    matches = find_benchmark_matches(
        *(
            read_corpus_table(spark, data_dir, table)
            for table in ("documents", "benchmark")
        )
    )
    item_ids = sort_array(array_distinct(col("matches.item_id").cast("array<string>")))
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with duplicates of earlier lines removed, and report which lines were removed."""
    deduplicated = remove_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "text", size("removed_lines").alias("n_removed"), "removed_lines"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with hashes of its token ids and decoded text."""
    tokens = encode_and_decode(
        read_corpus_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    )
    return tokens.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 likelihood under an HMM trained on 6 of 7 folds and under a unigram baseline."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = held_out(7, 2)
    model = fit_hidden_markov(documents.filter(~is_held_out))
    return score_likelihood(documents, model).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )
