"""Corpus preprocessing pipeline: quality filtering, line and document deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input schema. Run it with ``spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, when

from wattloom.llm.bpe import encode_and_decode
from wattloom.llm.decontamination import drop_contaminated
from wattloom.llm.frames import unique_column_name
from wattloom.llm.line_dedup import remove_duplicate_lines
from wattloom.llm.quality import filter_by_quality
from wattloom.llm.queries import read_corpus_table, load_vocabulary, train_quality_model
from wattloom.llm.simhash import drop_near_duplicates
from wattloom.session import get_or_create_session
from wattloom.sources.scratch import working_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality model, including those with null or blank text."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents left blank as a result, and update ``n_chars``."""
    removed_col = unique_column_name(docs, "removed_lines")
    deduped_df = remove_duplicate_lines(docs, removed=removed_col)
    is_unchanged = size(removed_col) == 0
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(is_unchanged, col("n_chars")).otherwise(length("text"))
        )
    return deduped_df.filter(is_unchanged | col("text").rlike(r"[^ \t\r\n]")).drop(
        removed_col
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate group, and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token IDs, token count and SHA-256 of the decoded text. Null text yields no tokens."""
    return encode_and_decode(docs, load_vocabulary()).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with working_tables() as materialize:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "input",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(get_or_create_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
