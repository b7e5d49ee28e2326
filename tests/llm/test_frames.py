from tests.compare import assert_same_rows
from wattloom.llm import frames


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("id", "'mine' AS word", "'mine' AS bits")
    filtered_df = frames.bloom_prefilter(df, spark.range(0, 100_000, 10), "id")
    assert filtered_df.columns == df.columns
    true_positives, false_positives = filtered_df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert true_positives == 10_000 and false_positives < 100
    assert frames.bloom_prefilter(df, spark.range(0), "id").isEmpty()


def test_selective_join_matches_inner_join_above_broadcast_threshold(
    spark, monkeypatch
):
    left_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 7)) AS key", "id"
    )
    right_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    monkeypatch.setattr(frames, "BROADCAST_VALUES", 100)
    assert_same_rows(
        frames.selective_join(left_df, right_df, "key", 2),
        left_df.join(right_df, "key"),
    )
