import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, levenshtein, lit, when

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_columns_preserved,
    documents,
    generate_text,
)
from wattloom.llm import frames
from wattloom.llm.edit_distance import bounded_edit_distance
from wattloom.llm.line_dedup import remove_duplicate_lines
from wattloom.session import create_small_dataframe


def apply_random_edits(
    rng: random.Random, line: str, max_edits: int, alphabet: str = "abxyz"
) -> str:
    """Apply up to ``max_edits`` random insertions, deletions or substitutions to a line."""
    for _ in range(max_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_bounded_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    alphabet = "abé🙂\ufeff"
    base_texts = [
        "".join(rng.choices(alphabet[: rng.randint(1, 5)], k=rng.randint(0, 14)))
        for _ in range(3000)
    ]
    base_texts += [generate_text(seed, 3000) for seed in range(4)]
    pairs = [
        {
            "a": a,
            "b": apply_random_edits(rng, a, rng.randint(0, 2 * edits + 2), alphabet),
        }
        for a in base_texts
    ] + [{"a": "x"}, {}]
    reference_distance = levenshtein("a", "b", edits)
    expected = when(reference_distance < 0, edits + 1).otherwise(reference_distance)
    pairs_df = create_small_dataframe(spark, pairs, "a string, b string")
    assert (
        pairs_df.filter(
            ~bounded_edit_distance(col("a"), col("b"), edits).eqNullSafe(expected)
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("edits", "bucket_lines"), [(2, 256), (2, 8), (1, 8), (3, 256)]
)
def test_removed_lines_match_brute_force(spark, edits, bucket_lines):
    rng = random.Random(edits)
    base_lines = [
        generate_text(length, 80)[:length].strip()
        for length in (*range(12, 70, 2), 95, 96, 97, 191, 192)
    ] + ["ab" * 20]
    variants = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 3 * edits + 2))
        for _ in range(500)
    ]
    templated_lines = [
        f"Your order has been sent, and its number is {rng.getrandbits(64):016x}"
        for _ in range(250)
    ]
    lines = rng.sample(
        [
            *variants,
            *templated_lines,
            *(apply_random_edits(rng, line, edits) for line in templated_lines[:50]),
        ],
        800,
    )
    lines_table = pa.table(
        {"place": range(800), "line": [line.strip() for line in lines]}
    )
    duplicates_sql = f"""SELECT DISTINCT a.place FROM listing a, listing b WHERE b.place < a.place AND (a.line = b.line
        OR least(length(a.line), length(b.line)) >= 16 AND abs(length(a.line) - length(b.line)) <= {edits}
        AND levenshtein(a.line, b.line) <= {edits})"""
    duplicate_positions = {
        pos
        for (pos,) in duckdb.connect()
        .register("listing", lines_table)
        .sql(duplicates_sql)
        .fetchall()
    }
    assert len(duplicate_positions) > 800 - len(set(lines)) + 50

    docs = documents(
        spark,
        (
            (doc_id, "\n".join(lines[8 * doc_id : 8 * doc_id + 8]))
            for doc_id in range(100)
        ),
    )
    actual = remove_duplicate_lines(
        docs, max_edits=edits, bucket_lines=bucket_lines
    ).collect()
    assert {
        8 * row.doc_id + line_index
        for row in actual
        for line_index in row.removed_lines
    } == duplicate_positions
    for row in actual:
        assert row.text == "\n".join(
            lines[pos]
            for pos in range(8 * row.doc_id, 8 * row.doc_id + 8)
            if pos not in duplicate_positions
        )


@pytest.mark.parametrize("broadcast_values", [frames.BROADCAST_VALUES, -1])
def test_handles_edge_cases_with_and_without_broadcast(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(frames, "BROADCAST_VALUES", broadcast_values)
    line = generate_text(0, 10)
    long_line = generate_text(1, 20_000)
    cases = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, f"{line}\n\n{line}\n\nYes", f"{line}\n\n\nYes"),
        (20, f"  {line}!\r\nYet\nYes\n{long_line}", f"Yet\n{long_line}"),
        (20, f"  {line}!\r\nYet\nYes\n{long_line}", f"Yet\n{long_line}"),
        (21, f"é{long_line[:-1]}🙂", ""),
    ]
    deduped_df = remove_duplicate_lines(
        documents(spark, (case[:2] for case in cases)).withColumn(
            "removed_lines", lit("old")
        )
    )
    expected = [(doc_id, text) for doc_id, _, text in cases]
    assert sorted(
        map(tuple, deduped_df.select("doc_id", "text").collect()), key=repr
    ) == sorted(expected, key=repr)
    assert_columns_preserved(deduped_df)
    assert_native_plan(deduped_df)


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_lines(documents(spark, [])).isEmpty()
