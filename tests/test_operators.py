from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException

from tests.compare import assert_same_rows, column
from wattloom.functions.sql import assign
from wattloom.operators.changes import compute_changes
from wattloom.operators.dedup import deduplicate
from wattloom.operators.folds import contiguous_folds
from wattloom.operators.metrics import forecast_errors, stopping_points
from wattloom.operators.quality import check_complementary
from wattloom.operators.reshape import align, pivot_wide, union_by_name
from wattloom.operators.scaling import SCALINGS, Scalers, fit_scaler_stages
from wattloom.operators.statistics import describe


def make_sequential_series(spark, rows: int):
    """Return a single series whose timestamps, values and labels equal the row position."""
    return spark.range(rows).selectExpr(
        "1 AS key",
        "id AS position",
        "id AS ts",
        "double(id) AS v",
        "double(id) AS label",
    )


@pytest.mark.parametrize(
    ("keep", "kept"), [("first", [1, 2, 4]), ("last", [1, None, 4]), ("none", [1, 4])]
)
def test_deduplicate_keeps_entire_row_including_nulls(spark, keep, kept):
    df = spark.createDataFrame(
        [(0, 1, 1), (5, 3, None), (5, 2, 2), (10, 4, 4)], "minute int, line int, v int"
    )
    assert column(deduplicate(df, ["minute"], ["line"], keep), "v", "minute") == kept


def test_pivot_rejects_duplicate_keys_without_latest_by(spark):
    df = spark.createDataFrame(
        [(0, "A", 1, 1.0), (0, "A", 2, None), (0, "B", 3, 3.0)],
        "t int, z string, n int, v double",
    )
    assert tuple(
        pivot_wide(df, ["t"], "z", ["A", "B", "C"], ["v"], latest_by=["n"]).first()
    ) == (0, None, 3, None)
    with pytest.raises(PySparkException, match="more than one row"):
        pivot_wide(df, ["t"], "z", ["A", "B"], ["v"]).collect()


def test_alignment_and_union(spark):
    left = spark.range(2).selectExpr("id", "'l' AS a")
    right = spark.range(1, 3).selectExpr("'r' AS b", "id")
    for how, ids in {"left": [0, 1], "full": [0, 1, 2], "left_semi": [1]}.items():
        assert column(align(left, [right], ["id"], how), "id", "id") == ids
    assert column(union_by_name([left, right]), "b", "id", "b") == [
        None,
        None,
        "r",
        "r",
    ]


def test_check_complementary_detects_row_errors_that_cancel_in_totals(spark):
    df = spark.createDataFrame(
        [(2.0, None), (None, 3.0), (None, None), (2.0, 3.0)], "a double, b double"
    )
    report = check_complementary(df, [], "a", "b").first()
    assert (
        report.totals_ok,
        report.lines_ok,
        report.both_missing,
        report.both_set,
    ) == (True, False, 1, 1)


def test_compute_changes_omits_unchanged_rows(spark):
    schema = "key int, v double, since string"
    old = spark.createDataFrame(
        [(1, None, "old"), (2, 2.0, "old"), (3, None, "old")], schema
    )
    new = spark.createDataFrame(
        [(1, None, "new"), (2, None, "new"), (4, None, "new")], schema
    )
    changes = (
        compute_changes(new, old, ["key"], keep_old=["since"]).orderBy("key").collect()
    )
    assert changes == [
        (2, None, "old", False),
        (3, None, "old", True),
        (4, None, "new", False),
    ]


def test_exact_quartiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    samples = [
        [1.0, 2.0, 3.0, 4.0],
        [0.1] * 7,
        [0.0] * 500 + [-0.0, 5e-324, -1e150, 1e150],
        rng.standard_cauchy(2001).tolist(),
        (1e6 + rng.integers(0, 9, 1000)).tolist(),
    ]
    rows = [
        (key, value)
        for key, values in enumerate([*samples, [7.0], []])
        for value in [*values, None]
    ]
    stats = describe(spark.createDataFrame(rows, "key int, v double"), ["key"], ["v"])
    *summaries, single, empty = stats.orderBy("key").collect()
    for values, summary in zip(samples, summaries, strict=True):
        expected = [
            len(values),
            np.mean(values),
            np.std(values, ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        ]
        assert summary[2:] == pytest.approx(expected)
    assert single[2:] == (1, 7, None, 7, 7, 7, 7, 7)
    assert empty[2:] == (0, *[None] * 7)


def test_scalers_fit_on_train_only_and_are_invertible(spark):
    df = spark.createDataFrame(
        [(0, 1.0, 5.0, None), (1, 3.0, 5.0, None), (2, 5.0, 7.0, 1.0)],
        "i int, a double, b double, c double",
    )
    scalers = Scalers.from_table(fit_scaler_stages(df.filter("i < 2"), ["a", "b", "c"]))
    for scaling in SCALINGS:
        scaled = scalers.apply(df, scaling, ["a", "b", "c"])
        assert column(scaled, "a", "i") == (
            [-1, 1, 3] if scaling == "standard" else [0, 1, 2]
        )
        assert column(scaled, "b", "i") == [0, 0, 2]
        assert column(scaled, "c", "i") == [None] * 3
        assert column(scalers.undo(scaled, scaling, ["a"]), "a", "i") == [1, 3, 5]


def test_error_metrics(spark):
    predictions = spark.createDataFrame(
        [(0, 1.0, 1.0), (0, 2.0, 2.0), (0, 3.0, 5.0)] + [(1, 0.1, 1.0)] * 3,
        ["key", "actual", "predicted"],
    )
    varying, constant = (
        forecast_errors(predictions, ["key"], ["mae", "mse", "r2"])
        .orderBy("key")
        .collect()
    )
    assert varying[1:] == pytest.approx((2 / 3, 4 / 3, -1))
    assert constant.r2 is None


def test_early_stopping_ignores_losses_after_stop_epoch(spark):
    log = [(1, epoch, float(loss), 2) for epoch, loss in enumerate([5, 4, 4, 6, 1], 1)]
    result = stopping_points(
        spark.createDataFrame(log, ["run", "epoch", "val_loss", "patience"]), ["run"]
    ).first()
    assert (result.stop_epoch, result.stopped, result.best_epoch) == (4, True, 2)


@pytest.mark.parametrize("rows", [0, 3, 5, 203])
def test_folds_are_contiguous_with_remainder_in_first_folds(spark, rows):
    keys = [
        (datetime(2017, 1, 1) + timedelta(hours=i // 7), i % 7) for i in range(rows)
    ]
    df = spark.createDataFrame(keys[::-1], "ts timestamp_ntz, market bigint")
    folds = column(
        assign(df, fold=contiguous_folds(df, 5, "ts", "market")), "fold", "ts", "market"
    )
    assert folds == [
        fold
        for fold, indices in enumerate(np.array_split(range(rows), 5))
        for _ in indices
    ]


def test_exact_quartiles_scan_input_once(spark):
    df = spark.range(0, 9000, 1, 3).selectExpr("sin(id % 2500) AS v")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    stats = describe(df.mapInArrow(count_rows, df.schema), [], ["v"]).select(
        "std", "p25", "p50", "p75"
    )
    quartiles = (
        f"percentile(v, {percentile / 100}) AS p{percentile}"
        for percentile in (25, 50, 75)
    )
    assert_same_rows(stats, df.selectExpr("stddev(v) AS std", *quartiles))
    assert rows_read.value == 9000
