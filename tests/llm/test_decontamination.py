import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    generate_text,
)
from wattloom.llm.decontamination import drop_contaminated, find_benchmark_matches
from wattloom.llm.suffix_array import SuffixArray
from wattloom.session import create_small_dataframe


def make_benchmark_df(spark, rows):
    return create_small_dataframe(
        spark,
        ({"item_id": item_id, "text": text} for item_id, text in rows),
        "item_id string, text string",
    )


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(
    doc_words: list[bytes], item_words: list[bytes], window: int
) -> list[tuple[int, int, int]]:
    """Return (document start, item start, length) for every match, longest first with ties broken by position."""
    match_lengths = np.zeros((len(doc_words) + 1, len(item_words) + 1), int)
    for start in reversed(range(len(doc_words))):
        match_lengths[start, :-1] = np.array(
            [word == doc_words[start] for word in item_words], int
        ) * (match_lengths[start + 1, 1:] + 1)
    positions = np.argwhere(match_lengths >= max(min(window, len(item_words)), 1))
    return sorted(
        ((i, j, match_lengths[i, j]) for i, j in positions), key=lambda match: -match[2]
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 3), min_size=3, max_size=60))
def test_suffixes_are_sorted(text):
    symbols = [*text, 0]
    assert list(SuffixArray(np.array(symbols), 64).order) == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_benchmark_matches_agree_with_brute_force(spark, block_bytes):
    rng = random.Random(0)

    def generate_random_text(max_words: int) -> str:
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "_\n"])
            for _ in range(rng.randint(0, max_words))
        )

    texts = [*EDGE_CASE_TEXTS, *(generate_random_text(80) for _ in range(60))]
    items = [
        (str(item_id), text)
        for item_id, text in enumerate(
            [
                None,
                "?",
                "ONE",
                "same " * 20,
                *(generate_random_text(25) for _ in range(12)),
            ]
        )
    ]
    docs = documents(spark, [*enumerate(texts), (3, texts[3])])
    benchmark_df = make_benchmark_df(spark, items * 2)
    actual = find_benchmark_matches(
        docs, benchmark_df, window=6, block_bytes=block_bytes
    ).collect()
    assert len(actual) == len(texts) and 10 < sum(
        row.n_hit > 0 for row in actual
    ) < len(texts)
    for row in actual:
        words = tokenize(texts[row.doc_id])
        matches_by_item = {
            item_id: matches
            for item_id, text in items
            if (matches := brute_force_matches(words, tokenize(text), 6))
        }
        matched_positions = {
            start + i
            for matches in matches_by_item.values()
            for start, _, length in matches
            for i in range(length)
        }
        assert (row.n_words, row.n_hit) == (len(words), len(matched_positions))
        assert {pos for span in row.spans for pos in range(*span)} == matched_positions
        assert row.matches == sorted(
            (item_id, *matches[0]) for item_id, matches in matches_by_item.items()
        )


def test_drops_only_documents_matching_a_full_window(spark):
    item_words = generate_text(1, 30).split()
    texts = [
        f"{generate_text(2, 200_000)} {' '.join(item_words[5:15]).upper()}",
        " ".join(item_words[:9]),
        " ".join(item_words[9:18]),
        None,
        "",
    ]
    docs = documents(
        spark,
        [
            *enumerate(texts),
            (None, " ".join(item_words)),
            (None, "clean"),
            (1, texts[1]),
        ],
    ).coalesce(1)
    clean_df = drop_contaminated(
        docs.sortWithinPartitions("doc_id"),
        make_benchmark_df(spark, [(None, " ".join(item_words))]),
    )
    assert [row.doc_id for row in clean_df.orderBy("doc_id").collect()] == [
        None,
        1,
        1,
        2,
        3,
        4,
    ]
    assert_columns_preserved(clean_df)


def test_empty_inputs_produce_no_matches(spark):
    matches_df = find_benchmark_matches(
        documents(spark, [(0, "two words")]), make_benchmark_df(spark, [])
    )
    assert matches_df.collect() == [(0, 2, 0, [], [])]
    assert find_benchmark_matches(
        documents(spark, []), make_benchmark_df(spark, [("a", "b")])
    ).isEmpty()
