"""Tests that wide training rows are scaled by compiled code and written without a sort."""

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_same_rows
from wattloom.feeds import REALTIME_LOADS
from wattloom.operators.scaling import SCALINGS
from wattloom.plans.lines import read_feed
from wattloom.plans.training import TrainingSet, load_training_set
from wattloom.settings import DEFAULTS


def test_export_writes_each_partition_without_sorting(spark, tmp_path, monkeypatch):
    df = spark.range(20).selectExpr(
        "id % 2 AS market_id",
        "timestamp_ntz'2017-01-01' + INTERVAL 5 MINUTE * id AS ts",
        "if(id < 15, 'train', 'test') AS split",
        "double(id) AS label",
        "sqrt(id) AS v",
    )
    training_set = TrainingSet.from_rows(df, ["v"])
    monkeypatch.setattr(
        DataFrameWriter,
        "partitionBy",
        lambda *_: pytest.fail("all rows would be sorted"),
    )
    training_set.export(str(tmp_path))
    for scaling in SCALINGS:
        assert_same_rows(
            load_training_set(spark, str(tmp_path), scaling),
            training_set.scaled(scaling),
        )


def test_sets_huge_method_limit_on_external_session_only_if_unset(spark, empty_dir):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(config_key)
    read_feed(session, empty_dir, REALTIME_LOADS, DEFAULTS)
    assert session.conf.get(config_key) == "8000"
    session.conf.set(config_key, "20000")
    read_feed(session, empty_dir, REALTIME_LOADS, DEFAULTS)
    assert session.conf.get(config_key) == "20000"
