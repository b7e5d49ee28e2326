"""Failure recovery tests for streaming jobs. Uninterrupted runs are covered in test_definitions."""

from collections import Counter
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.archive_data import (
    LOADS,
    read_downloads,
    get_selected_members,
    read_zip_members,
)
from tests.compare import assert_same_rows, defined
from wattloom.cli import discover_jobs
from wattloom.plans.archives import unpack_archives
from wattloom.sources.store import AppendOnlyTable, KeyedTable, VersionedFolder
from wattloom.sources.tables import read_table
from wattloom.streaming.archives import (
    maintain_archives,
    member_catalog,
    stream_archive_ingest,
)


def inject_upsert_failure(monkeypatch, fail_on_call: int, after_writing: bool) -> None:
    """Make the nth upsert fail, immediately before or after it commits."""
    original_upsert = KeyedTable.append
    call_counter = count(1)

    def failing_upsert(*args):
        should_fail = next(call_counter) == fail_on_call
        if after_writing or not should_fail:
            original_upsert(*args)
        if should_fail:
            raise OSError("stopped by the test")

    monkeypatch.setattr(KeyedTable, "append", failing_upsert)


@pytest.mark.parametrize(
    ("job", "definition", "after_writing"),
    [
        ("stream_latest_forecast", "latest_forecast_versions", False),
        ("stream_load_gaps", "load_gaps", True),
        ("stream_weather_readings", "unrepeated_weather", True),
        ("stream_forecast_errors", "daily_forecast_errors", False),
    ],
)
def test_restart_does_not_lose_or_duplicate_rows(
    spark, built_dir, tmp_path, monkeypatch, job, definition, after_writing
):
    inject_upsert_failure(monkeypatch, 2, after_writing)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        discover_jobs()[job](spark, built_dir, str(tmp_path))
    assert_same_rows(
        discover_jobs()[job](spark, built_dir, str(tmp_path)),
        defined(definition, built_dir),
    )


def test_ignores_uncommitted_landing_rows(spark, built_dir, tmp_path):
    reports_df = read_table(spark, built_dir, "weather_reports")
    landing = VersionedFolder(spark, f"{tmp_path}/landing/weather_reports")
    with pytest.raises(ZeroDivisionError), landing.writing() as commit:
        reports_df.write.parquet(f"{commit.path}/rows")
        raise ZeroDivisionError
    readings_df = discover_jobs()["stream_weather_readings"](
        spark, built_dir, str(tmp_path), batches=1
    )
    assert_same_rows(readings_df, defined("unrepeated_weather", built_dir))


def make_file_stream(spark, rows, source_dir):
    """Return a file stream over a new directory and a function that appends the rows matching a condition to it."""
    source_dir.mkdir()
    return spark.readStream.schema(rows.schema).parquet(str(source_dir)), (
        lambda condition: rows.filter(condition)
        .write.mode("append")
        .parquet(str(source_dir))
    )


def test_newer_download_retires_superseded_members(spark, downloads_dir, tmp_path):
    downloads, append_batch = make_file_stream(
        spark, read_table(spark, downloads_dir, "feed_archives"), tmp_path / "in"
    )
    maintainer = maintain_archives(downloads, str(tmp_path))
    catalog = member_catalog(spark, str(tmp_path))
    for incoming_ids, expected_ids in (("0, 7", {0, 7}), ("1, 8", {1}), ("2, 3", {1})):
        append_batch(f"archive_id IN ({incoming_ids})")
        maintainer.catch_up()
        assert {row.archive_id for row in catalog.read().collect()} == expected_ids
    assert (tmp_path / "retired/1/pal/20170101/0/older.csv").read_bytes() == LOADS


def test_streaming_archive_ingest_matches_batch_after_restart(
    spark, downloads_dir, tmp_path, monkeypatch
):
    inject_upsert_failure(monkeypatch, 3, after_writing=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        stream_archive_ingest(spark, downloads_dir, str(tmp_path))
    archives = stream_archive_ingest(spark, downloads_dir, str(tmp_path)).collect()

    downloads = read_downloads(downloads_dir)
    files = get_selected_members(downloads_dir)
    corrupt_counts = Counter(
        (d["market_id"], d["archive_path"])
        for d in downloads
        if read_zip_members(d["content"]) is None
    )
    assert {row[:2]: row.downloads for row in archives} == Counter(
        (d["market_id"], d["archive_path"]) for d in downloads
    )
    for row in archives:
        sizes = [
            len(file["content"])
            for file in files
            if file["archive_id"] == row.archive_id
        ]
        assert (row.unreadable, row.files, row.total_bytes) == (
            corrupt_counts[row[:2]],
            len(sizes),
            sum(sizes),
        )
    members = member_catalog(spark, str(tmp_path)).read().collect()
    extracted_contents = {
        (row.archive_id, row.member): (tmp_path / "files" / row.location).read_bytes()
        for row in members
    }
    assert extracted_contents == {
        (file["archive_id"], file["member"]): file["content"] for file in files
    }
    assert (
        AppendOnlyTable(spark, str(tmp_path / "quarantine/landed_archives"))
        .read()
        .count()
        == corrupt_counts.total()
    )

    unpack_archives(spark, downloads_dir, str(tmp_path / "batch"))
    streaming_paths, batch_paths = (
        {file.relative_to(root) for file in root.rglob("*") if file.is_file()}
        for root in (tmp_path / "files", tmp_path / "batch/files")
    )
    assert streaming_paths == batch_paths
