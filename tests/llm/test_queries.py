"""Test the reports on the provided tables using held-out accuracy, recall and, where possible, reference SQL."""

import hashlib
import os
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.compare import assert_same_rows, run_sql, run_jobs_concurrently
from tests.llm.test_simhash import reference_fingerprint
from wattloom.llm import queries

REPORTS = [
    queries.document_quality,
    queries.simhash_components,
    queries.balanced_shards,
    queries.document_languages,
    queries.embedding_neighbours,
    queries.benchmark_overlap,
    queries.deduplicated_lines,
    queries.token_round_trip,
    queries.document_likelihoods,
]


@pytest.fixture(scope="module")
def results(spark, small_dir) -> dict[str, pd.DataFrame]:
    return run_jobs_concurrently(spark, REPORTS, small_dir)


@pytest.fixture(scope="module")
def beside_documents(results, small_dir):
    documents = pd.read_parquet(f"{small_dir}/documents.parquet")

    def join_with_documents(report: str) -> pd.DataFrame:
        assert sorted(results[report].doc_id) == sorted(documents.doc_id)
        return results[report].merge(documents, on="doc_id", suffixes=("", "_given"))

    return join_with_documents


def test_quality_accuracy_on_held_out_documents(beside_documents, small_dir):
    df = beside_documents("document_quality").merge(
        pd.read_parquet(f"{small_dir}/labels.parquet")
    )
    assert list(df.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in df.doc_id
    ]
    held_out_df = df[df.held_out]
    assert (held_out_df.predicted == held_out_df.quality).groupby(
        held_out_df.quality
    ).mean().min() >= 0.95


def test_language_accuracy_on_held_out_documents(beside_documents):
    held_out_df = beside_documents("document_languages").query("held_out")
    assert (held_out_df.lang_pred == held_out_df.lang).mean() >= 0.99


def test_fingerprints_are_hexadecimal_and_duplicates_share_a_component(
    beside_documents,
):
    df = beside_documents("simhash_components")
    assert list(df.fingerprint[:60]) == [
        f"{reference_fingerprint(text):016x}" for text in df.text[:60]
    ]
    assert (df.component_id <= df.groupby("text").doc_id.transform("min")).all()


def test_shard_sizes_are_within_one_document_of_mean(beside_documents):
    df = beside_documents("balanced_shards")
    assert list(df.text_crc32) == [zlib.crc32(text.encode()) for text in df.text]
    sizes = df.groupby("shard")["size"].sum()
    assert len(sizes) == 40 and (sizes - sizes.mean()).abs().max() <= df["size"].max()


def test_secret_findings_flag_held_out_tokens_but_not_long_words_or_numbers(
    spark, data_root
):
    # The smaller datasets have no secrets in their 20% held-out split.
    findings_df = (
        queries.secret_findings(spark, str(data_root / "sf0.1"))
        .where("held_out")
        .toArrow()
        .to_pandas()
    )
    predictions = {"assigned": set(), "ordinary": set()}
    for row in findings_df.merge(
        pd.read_parquet(data_root / "sf0.1/documents.parquet")
    ).itertuples():
        value = row.text[row.start : row.start + row.length]
        assert row.value_sha256 == hashlib.sha256(value.encode()).hexdigest()
        if row.text[: row.start].endswith('token = "'):
            predictions["assigned"].add(row.is_secret)
        elif value.isalpha() or value.isdigit():
            predictions["ordinary"].add(row.is_secret)
    assert predictions == {"assigned": {True}, "ordinary": {False}}


def test_recall_of_embedding_neighbours(results, small_dir):
    embeddings = (
        pd.read_parquet(f"{small_dir}/embeddings.parquet").set_index("vec_id").embedding
    )
    vectors = np.stack(embeddings).astype(float)
    exact = set()
    for query_id in embeddings.index[embeddings.index % 100 == 0]:
        nearest = embeddings.index[
            np.argsort(np.linalg.norm(vectors - embeddings[query_id], axis=1))[1:11]
        ]
        exact |= {(query_id, neighbour) for neighbour in nearest}
    actual = results["embedding_neighbours"]
    assert len(actual) == len(exact) and len(
        exact & set(zip(actual.query_id, actual.vec_id))
    ) >= 0.9 * len(exact)


def test_benchmark_overlap_matches_reference_sql(results, small_dir):
    tables = {
        name: pq.read_table(f"{small_dir}/{name}.parquet")
        for name in ("documents", "benchmark")
    }
    expected = run_sql(small_dir, queries.BENCHMARK_OVERLAP_SQL, **tables)
    assert_same_rows(
        pa.Table.from_pandas(results["benchmark_overlap"], expected.schema), expected
    )
    assert results["benchmark_overlap"].contaminated.any()


def test_removes_duplicate_lines(beside_documents):
    df = beside_documents("deduplicated_lines")
    lines = df.text[df.text != ""].str.split("\n").explode()
    assert lines.is_unique and len(lines) + df.n_removed.sum() == len(
        df.text_given.str.split("\n").explode()
    )


def test_token_digests_match_reference_tokenizer(beside_documents):
    tokenizer = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{queries.VOCABULARY_FILE}"
    )
    for row in beside_documents("token_round_trip").itertuples():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids),
            *digests,
        )


def test_markov_model_outperforms_unigram_baseline_on_held_out_documents(
    beside_documents,
):
    df = beside_documents("document_likelihoods")
    assert set(df.train_tokens) == {df.n_tokens[~df.held_out].sum()}
    assert (df.score > df.base_score)[df.held_out].mean() > 0.9
