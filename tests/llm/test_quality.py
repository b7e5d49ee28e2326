import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from wattloom.llm.quality import fit_quality_model, filter_by_quality, score_quality
from wattloom.session import create_small_dataframe


def good_text(seed: int, lines: int = 5) -> str:
    return "\n".join(
        generate_text(100 * seed + line, 12 + (seed + line) % 30)
        for line in range(lines)
    )


def junk_text(seed: int, lines: int = 5) -> str:
    """Generate low-quality text by applying one of three corruptions, selected by the seed."""
    text = good_text(seed, lines)
    return [
        text.upper().replace(" ", "!! "),
        text.replace(" ", "### "),
        text.replace(" ", " spam spam spam "),
    ][seed % 3]


def make_labels_df(spark, pairs):
    return create_small_dataframe(
        spark,
        ({"doc_id": doc_id, "quality": label} for doc_id, label in pairs),
        "doc_id long, quality int",
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [
        (doc_id, good_text(doc_id) if doc_id % 4 else junk_text(doc_id))
        for doc_id in range(200)
    ]
    edge_case_labels = [(1, 1), (2, 0), (3, None), (None, 0), (900, 1), (999, 0)]
    labels_df = make_labels_df(
        spark,
        [*((doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)), *edge_case_labels],
    )
    return documents(spark, [*rows, rows[5], (900, None), (None, "no id")]), labels_df


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_filter_keeps_only_high_quality_held_out_documents(spark, model):
    rows = [
        (i, good_text(i, 1 + i % 7) if i % 2 else junk_text(i, 1 + i % 7))
        for i in range(300, 400)
    ]
    filtered_df = filter_by_quality(documents(spark, rows), model)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(301, 400, 2)
    )
    assert_columns_preserved(filtered_df)


def test_lines_are_scored_individually_and_weighted_by_length(spark, model):
    lines = [
        *good_text(500, 4).split("\n"),
        *junk_text(501, 3).split("\n"),
        *good_text(502, 4).split("\n"),
    ]
    row = score_quality(documents(spark, [(0, "\n\n".join(lines))]), model).first()
    assert [probability > 0.5 for probability in row.line_quality] == [True] * 4 + [
        False
    ] * 3 + [True] * 4
    assert row.quality == pytest.approx(
        np.average(row.line_quality, weights=[len(line) for line in lines])
    )


def test_context_affects_ambiguous_line_score(spark, model):
    rows = [
        (i, f"{text_fn(600, 2)}\nthe end\n{text_fn(603, 2)}")
        for i, text_fn in enumerate([junk_text, good_text])
    ]
    junk_context_row, good_context_row = (
        score_quality(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert junk_context_row.line_quality[2] < good_context_row.line_quality[2]


def test_scores_edge_case_and_duplicate_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, good_text(7, 3000)),
        (None, good_text(7, 3000)),
    ]
    scored = (
        score_quality(documents(spark, rows).selectExpr("*", "'old' AS quality"), model)
        .orderBy("doc_id")
        .collect()
    )
    assert len(scored) == len(rows) and all(0 <= row.quality <= 1 for row in scored)
    assert (
        scored[0].quality == pytest.approx(scored[1].quality)
        and scored[0].quality > 0.9
    )
    assert [(row.quality, row.line_quality) for row in scored[2:5]] == [(0, [])] * 3


def test_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    first, second = (
        fit_quality_model(docs_df.repartition(n), labels_df, sample_size=40)
        for n in (1, 5)
    )
    assert first.weights == pytest.approx(second.weights)


def test_score_defaults_to_one_half_without_labels(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, make_labels_df(spark, []))
    assert score_quality(empty_df, model).isEmpty()
    assert score_quality(
        documents(spark, [(0, good_text(0))]), model
    ).first().quality == pytest.approx(0.5)
