import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_native_plan,
    assert_columns_preserved,
    documents,
    generate_text,
)
from wattloom.llm.sharding import assign_shards, write_shards


def assert_contiguous_slots(rows) -> None:
    for _, slots in rows.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


@pytest.fixture(scope="module")
def corpus(spark):
    """Return a skewed corpus where one text fills a third of the rows and the other texts each appear twice."""
    return documents(
        spark,
        (
            (
                i,
                (
                    generate_text(i // 3, 1 + i // 3 % 40)
                    if i % 3
                    else generate_text(0, 20)
                ),
            )
            for i in range(3000)
        ),
    )


def test_shard_boundaries_meet_tolerance_and_split_only_oversized_groups(corpus):
    sharded_df = assign_shards(corpus, 8, tolerance=0.02)
    rows = sharded_df.toArrow().to_pandas()
    assert (
        sorted(rows.doc_id) == list(range(3000))
        and (rows["size"] == rows.text.str.len() + 16).all()
    )
    boundaries = rows.groupby("shard")["size"].sum().cumsum() / rows["size"].sum() * 8
    assert list(boundaries) == pytest.approx(range(1, 9), abs=0.02)
    assert list(
        rows.groupby("text").shard.nunique().loc[lambda counts: counts > 1].index
    ) == [generate_text(0, 20)]
    assert_contiguous_slots(rows)
    assert_native_plan(sharded_df)
    assert_columns_preserved(sharded_df)


def test_exact_shards_are_independent_of_partitioning_and_task_size(corpus):
    baseline_df = assign_shards(corpus, 3, tolerance=0)
    repartitioned_df = assign_shards(
        corpus.repartition(7), 3, tolerance=0, task_bytes=20_000
    )
    assert sorted(baseline_df.collect()) == sorted(repartitioned_df.collect())
    task_sizes = (
        repartitioned_df.selectExpr("spark_partition_id() AS task", "size")
        .groupBy("task")
        .sum("size")
        .collect()
    )
    assert max(size for _, size in task_sizes) <= 20_000


def test_texts_are_shuffled_once(spark, tiny_dir):
    sharded_df = assign_shards(spark.read.parquet(f"{tiny_dir}/documents.parquet"), 4)
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )


def test_assigns_slots_to_edge_case_and_duplicate_rows(spark):
    input_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, None),
        (None, None),
        *[(77, "again")] * 5,
    ]
    rows = (
        assign_shards(
            documents(spark, input_rows).selectExpr("*", "'old' AS shard"), 40
        )
        .toArrow()
        .to_pandas()
    )
    assert sorted(rows["size"]) == sorted(
        len((text or "").encode()) + 16 for _, text in input_rows
    )
    assert (
        rows.shard.between(0, 39).all() and rows[rows.doc_id == 77].shard.nunique() == 1
    )
    assert_contiguous_slots(rows)
    assert assign_shards(documents(spark, []), 4).isEmpty()


def test_written_shards_contain_all_texts_in_slot_order(corpus, tmp_path):
    write_shards(corpus.select("doc_id", "text"), str(tmp_path / "shards"), 4)
    tables = [
        pq.read_table(path)
        for path in sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    ]
    assert len(tables) == 4 and all(
        table["slot"].to_pylist() == list(range(len(table))) for table in tables
    )
    assert sorted(
        text for table in tables for text in table["text"].to_pylist()
    ) == sorted(r.text for r in corpus.collect())
