from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.compare import column
from wattloom.cli import main
from wattloom.errors import SchemaError
from wattloom.operators.changes import DELETED
from wattloom.session import run_concurrently
from wattloom.sources.folders import Folder
from wattloom.sources.scratch import materialize, create_scratch_folder, working_tables
from wattloom.sources.store import (
    AppendOnlyTable,
    KeyedTable,
    PublishedTable,
    StoredTable,
    day_range_predicate,
)
from wattloom.sources.tables import read_table
from wattloom.streaming import upkeep


def test_replace_overwrites_previous_version_and_preserves_partition_types(
    spark, tmp_path, capsys
):
    table = StoredTable(spark, str(tmp_path / "a table"))
    df = spark.range(3).selectExpr("id AS part", "'x' AS v")
    table.replace(df, ["part"])
    assert (
        table.replace(df.filter("part = 1"), ["part"]).collect()
        == table.read().collect()
        == [(1, "x")]
    )
    table.replace(df.filter("false"), ["part"])
    assert table.read().dtypes == df.dtypes and table.read().isEmpty()
    main(["obsolete", table.path])
    assert (
        capsys.readouterr().out.splitlines()
        == [commit.path for commit in table.history()][:0:-1]
    )


def test_failed_write_or_callback_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('stopped'), id) AS id")
        )
    with pytest.raises(ZeroDivisionError):
        table.replace(spark.range(9), along_with=[lambda: 1 / 0])
    assert column(table.read(), "id", "id") == [0, 1]


def test_upserts_deletes_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.append(spark.range(3).selectExpr("id", "'old' AS v"), "first")
    table.append(
        spark.range(1, 4).selectExpr("id", "string(NULL) AS v", f"id = 2 AS {DELETED}"),
        "second",
    )
    expected = [(0, "old"), (1, None), (3, None)]
    assert table.read().orderBy("id").collect() == expected
    assert table.read("id > 0", spark.range(3)).collect() == [(1, None)]
    table.compact()
    assert table.read().orderBy("id").collect() == expected
    assert len(table.current()) == 1


def test_compaction_skips_large_base_commit_and_preserves_tombstones(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.append(spark.range(20_000))
    base_commit = table.latest()
    for key in range(3):
        table.append(spark.range(key, key + 1).selectExpr("id", f"true AS {DELETED}"))
    table.compact()
    assert (
        table.current()[1:] == [base_commit]
        and table.read().count() == 20_000 - 3
        and len(table.obsolete()) == 3
    )


def test_day_range_predicate_covers_all_days_regardless_of_gap_count(spark):
    days = spark.range(3000).selectExpr("id", "date_from_unix_date(int(id)) AS day")
    assert column(
        days.filter(day_range_predicate(days.filter("id IN (3, 4, 900)"))), "id", "id"
    ) == [3, 4, 900]
    matched_ids = set(
        column(
            days.filter(
                day_range_predicate(days.filter("id % 2 = 0 AND id < 200 OR id = 2999"))
            ),
            "id",
            "id",
        )
    )
    assert {*range(0, 200, 2), 2999} <= matched_ids <= {*range(200), 2999}
    assert days.filter(day_range_predicate(days.filter("false"))).isEmpty()


def test_publish_refuses_to_overwrite_unmanaged_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        PublishedTable(spark, str(tmp_path)).replace(spark.range(1))


def test_batch_append_is_idempotent_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(upkeep, "_COMPACT_BEYOND", 1)
    table = AppendOnlyTable(spark, str(tmp_path), "id")
    for tag in "abbcc":
        upkeep.append_idempotently(table, tag, lambda: spark.range(2))
        assert table.last_written().count() == 2
    assert table.read().count() == 6 and len(table.current()) == 2


def test_working_tables_from_other_threads_are_cleaned_up_on_context_exit(spark):
    with working_tables() as materialize_in_outer_scope:
        (inner_df,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "inner")
        )
        folder = Folder(spark, inner_df.inputFiles()[0].rpartition("/")[0])
        result = materialize_in_outer_scope(inner_df, "result")
        assert folder.names()
    assert not folder.names() and result.count() == 3


def test_working_tables_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    (file,) = materialize(spark.range(1, numPartitions=1), "test").inputFiles()
    assert file.startswith(Path(checkpoint_dir).as_uri())


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def test_schema_error_lists_type_mismatches_and_missing_columns(spark, tmp_path: Path):
    spark.range(1).selectExpr("id AS run_id", "'1' AS epoch").write.parquet(
        str(tmp_path / "epoch_losses.parquet")
    )
    with pytest.raises(SchemaError, match="epoch is string, not int; loss is absent"):
        read_table(spark, str(tmp_path), "epoch_losses")


def stored_bytes(df) -> int:
    return sum(
        Path(file.removeprefix("file:")).stat().st_size for file in df.inputFiles()
    )


def test_series_encoding_reduces_working_table_size(spark):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "pmod(hash(id), 1000000) / 100 AS load"
    )
    encoded_df = materialize(df, "loads", series=True)
    assert encoded_df.collect() == df.collect()
    assert stored_bytes(encoded_df) < 0.8 * stored_bytes(materialize(df, "loads"))


def test_series_encoding_compresses_sequential_timestamps_and_ids(spark):
    df = spark.range(0, 50_000, 1, 1).selectExpr(
        "id", "timestamp_ntz'2017-01-01' + INTERVAL 5 MINUTE * id AS ts"
    )
    encoded_df = materialize(df, "steps", series=True)
    assert encoded_df.collect() == df.collect()
    assert (
        encoded_df.filter("id > 45000").collect() == df.filter("id > 45000").collect()
    )
    assert stored_bytes(encoded_df) < 5000
