from functools import partial

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from tests.llm.test_quality import good_text, junk_text, make_labels_df
from wattloom.session import run_concurrently, create_small_dataframe
from wattloom.sources.scratch import materialize

BOILERPLATE = generate_text(-1, 15)
ITEM = generate_text(-2, 40)
LONG = generate_text(-3, 6000)
CLEAN_DOCUMENTS = {doc_id: good_text(doc_id + 1) for doc_id in range(60)}
INJECTED_DOCUMENTS = {
    **{doc_id: junk_text(doc_id) for doc_id in range(100, 130)},
    200: f"{BOILERPLATE}\n{good_text(200)}",
    201: f"{BOILERPLATE[:-1]}\n{good_text(201)}",
    202: CLEAN_DOCUMENTS[5],
    300: LONG,
    301: f"{LONG} One more.",
    400: f"{good_text(400)} {ITEM}",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCUMENTS | INJECTED_DOCUMENTS
    docs = documents(spark, texts.items()).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    docs.write.parquet(f"{path}/documents.parquet")
    make_labels_df(
        spark, ((doc_id, int(doc_id // 100 != 1)) for doc_id in texts)
    ).write.parquet(f"{path}/labels.parquet")
    create_small_dataframe(
        spark, [{"item_id": 0, "text": ITEM}], "item_id long, text string"
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    docs, dropped_ids = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == input_docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in input_docs.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert dropped_ids == [set(range(100, 130)), {202}, {301}, {400}]
    rows = docs.collect()
    assert {row.doc_id: row.text for row in rows} == CLEAN_DOCUMENTS | {
        200: INJECTED_DOCUMENTS[200],
        201: good_text(201),
        300: LONG,
    }
    assert all(row.n_chars == len(row.text) for row in rows)
    assert_columns_preserved(docs)


def test_pipeline_tokenizes_retained_documents(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert sorted(row.doc_id for row in rows) == [*CLEAN_DOCUMENTS, 200, 201, 300]
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in rows)


def test_each_stage_handles_edge_cases_and_empty_input(spark, folder):
    rows = [*enumerate(EDGE_CASE_TEXTS, 500), *[(None, CLEAN_DOCUMENTS[0])] * 2]
    edge_case_docs = documents(spark, rows).selectExpr("*", "bigint(NULL) AS n_chars")

    def collect_output_ids(stage, docs) -> list[int | None]:
        return [row.doc_id for row in stage(spark, docs, folder).collect()]

    jobs = (
        partial(collect_output_ids, stage, docs)
        for docs in (edge_case_docs, edge_case_docs.filter("false"))
        for _, stage in corpus_pipeline.STAGES
    )
    results = run_concurrently(spark, *jobs)
    assert [ids.count(None) for ids in results[:5]] == [2, 2, 1, 2, 2] and results[
        5:
    ] == [[]] * 5
