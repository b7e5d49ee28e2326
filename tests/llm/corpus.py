"""Small synthetic corpora and shared assertions for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from wattloom.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "one",
    "Two WORDS",
    "12345 !!! ...",
    "İstanbul ΟΔΟΣ Straße e\u0301 \u0301x ǅ ﬁn\u00a0nbsp\u2003em\u0085nel\x1cfs\x0bvt\x00nul",
    "日本語のテキスト 🙂👍🏽 русский текст",
    "same " * 300,
    "x" * 5000,
]

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = [
    "document",
    "fields",
    "key",
    "piece",
    "found",
    "place",
    "line",
    "count",
    "score",
    "a.b",
    "Value",
]


def generate_text(
    seed: int,
    num_words: int,
    syllables: str = "th an er on re in ed nd ha at en es of or",
) -> str:
    """Generate a single line of sentences from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows, with extra columns to expose name collisions."""
    df = create_small_dataframe(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in rows),
        "doc_id long, text string",
    )
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))).repartition(
        3
    )


def assert_columns_preserved(df: DataFrame) -> None:
    assert df.select(
        *(f"`{name}`" for name in CONFLICTING_COLUMNS)
    ).distinct().collect() == [("mine",) * len(CONFLICTING_COLUMNS)]


def assert_native_plan(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )


def assert_hashed_before_exploding(df: DataFrame) -> None:
    """Assert that no plan node above Generate reads the full text, which would reprocess it for every exploded row."""
    downstream_plan, generate_node, _ = (
        df._jdf.queryExecution().optimizedPlan().toString().rpartition("Generate")
    )
    assert generate_node and "(text#" not in downstream_plan
