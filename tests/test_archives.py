"""Test the archive jobs against a pure Python reference implementation that reads the same downloads."""

import csv
import hashlib
from collections import Counter, defaultdict
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest

from tests.archive_data import (
    LOADS,
    read_downloads,
    get_selected_members,
    parse_csv_rows,
    parse_valid_lines,
    read_zip_members,
    build_zip,
)
from tests.compare import assert_same_rows, column, to_arrow_like, run_sql, stored
from wattloom.cli import main
from wattloom.definitions import definition
from wattloom.errors import DataQualityError
from wattloom.feeds import REALTIME_LOADS
from wattloom.plans import archives
from wattloom.plans.consolidation import consolidate_plant_prices
from wattloom.plans.stages import feature_table_from_folders
from wattloom.session import create_small_dataframe
from wattloom.settings import DEFAULTS
from wattloom.sources.archives import extract_chunks, load_file_chunks, write_members
from wattloom.sources.feed_files import get_feed_layout, parse_files
from wattloom.sources.landing import FeedFolders, read_landed_downloads
from wattloom.sources.tables import SCHEMAS, require_columns


def test_manifest_counts_downloads_of_expected_paths(spark, downloads_dir):
    download_counts = Counter(
        (row["market_id"], row["archive_path"]) for row in read_downloads(downloads_dir)
    )
    manifest = archives.archive_manifest(spark, downloads_dir).collect()
    assert len(manifest) == 144 * len({market for market, _ in download_counts})
    for row in manifest:
        assert row.downloads == download_counts[row.market_id, row.archive_path]
        assert row.missing == (row.downloads == 0) == (row.last_landed_at is None)
    assert (
        1,
        "pal",
        "20170101",
        "pal/20170101pal_csv.zip",
        6,
        datetime(2019, 1, 5),
        False,
    ) in manifest


def test_manifest_selects_months_within_each_year(spark, downloads_dir):
    manifest_df = archives.archive_manifest(
        spark,
        downloads_dir,
        years=[2016, 2018],
        months=[2],
        feeds=["realtime"],
        zonal=False,
    )
    paths = column(manifest_df.filter("market_id = 1"), "archive_path", "month_key")
    assert paths == [
        "realtime/20160201realtime_gen_csv.zip",
        "realtime/20180201realtime_gen_csv.zip",
    ]
    with pytest.raises(ValueError, match="unknown feeds"):
        archives.archive_manifest(spark, downloads_dir, feeds=["gas"])


def test_unpack_preserves_bytes_prevents_path_traversal_and_is_idempotent(
    spark, downloads_dir, tmp_path
):
    out = tmp_path / "out"
    listing_df = archives.unpack_archives(spark, downloads_dir, str(out))
    files = get_selected_members(downloads_dir)
    expected = [
        {
            **f,
            "size_bytes": len(f["content"]),
            "sha256": hashlib.sha256(f["content"]).hexdigest(),
        }
        for f in files
    ]
    assert_same_rows(listing_df, to_arrow_like(listing_df, expected))

    written = {
        (out / "files" / row.location): row
        for row in stored(spark, out / "unpack_archives").collect()
    }
    for path, row in written.items():
        assert path.resolve().is_relative_to(out / "files" / str(row.market_id))
        assert hashlib.sha256(path.read_bytes()).hexdigest() == row.sha256
    assert out / "files/1/pal/20170101/1/d.csv" in written and list(
        tmp_path.iterdir()
    ) == [out]
    corrupt_ids = sorted(
        row["archive_id"]
        for row in read_downloads(downloads_dir)
        if read_zip_members(row["content"]) is None
    )
    assert (
        column(
            stored(spark, out / "quarantine/unpack_archives"),
            "archive_id",
            "archive_id",
        )
        == corrupt_ids
    )

    inodes = {path: path.stat().st_ino for path in written}
    assert_same_rows(
        archives.unpack_archives(spark, downloads_dir, str(out)), listing_df
    )
    assert inodes == {path: path.stat().st_ino for path in written}


def test_restart_removes_partial_file_from_interrupted_run(
    spark, downloads_dir, tmp_path
):
    staging_dir = tmp_path / "files/_drafts"
    staging_dir.mkdir(parents=True)
    (staging_dir / "1-0").write_bytes(LOADS[:9])
    archives.unpack_archives(spark, downloads_dir, str(tmp_path))
    assert not list(staging_dir.iterdir())
    assert (tmp_path / "files/1/pal/20170101/1/d.csv").read_bytes() == LOADS


@pytest.mark.parametrize(
    ("job", "feeds"),
    [
        (archives.read_price_files, "damlbmp|realtime"),
        (archives.read_load_files, "pal"),
        (archives.read_forecast_files, "isolf"),
        (archives.read_weather_files, "weather"),
    ],
)
def test_each_file_is_parsed_using_its_own_header(
    spark, downloads_dir, tmp_path, job, feeds
):
    parsed_df = job(spark, downloads_dir, str(tmp_path))
    assert_same_rows(
        parsed_df, to_arrow_like(parsed_df, parse_valid_lines(downloads_dir, feeds))
    )
    if job is archives.read_load_files:
        quarantine_df = (
            stored(spark, tmp_path / "quarantine/pal_files")
            .filter("market_id = 1")
            .orderBy("line_no")
        )
        expected = [("d.csv", 5, "field_count"), ("d.csv", 6, "bad_time")]
        assert quarantine_df.select("member", "line_no", "reason").collect() == expected
    if job is archives.read_price_files:
        missing_df = stored(spark, tmp_path / "reports/missing_price_folders")
        ingested_df = parsed_df.selectExpr(
            "market_id", "feed", "left(split(archive_path, '/')[1], 8)"
        )
        assert (
            missing_df.filter("market_id = 1").count() == 72
            and missing_df.intersect(ingested_df).isEmpty()
        )


def test_header_drift_report_matches_reference(spark, downloads_dir):
    layouts = defaultdict(list)
    for file in get_selected_members(downloads_dir):
        if file["member"].endswith(".csv") and file["content"]:
            layouts[
                file["archive_path"].split("/")[0],
                "|".join(parse_csv_rows(file["content"])[0]),
            ].append(file)
    most_common = dict(
        sorted(
            layouts, key=lambda layout: (-len(layouts[layout]), layout), reverse=True
        )
    )
    expected = [
        (feed, header, len(files), len({file["market_id"] for file in files}))
        + (
            min(file["member"] for file in files),
            max(file["member"] for file in files),
            most_common[feed] == header,
        )
        for (feed, header), files in layouts.items()
    ]
    assert sorted(
        archives.header_drift_report(spark, downloads_dir).collect()
    ) == sorted(expected)


def build_feed_table(downloads_dir: str, feeds: str, *path_parts: str) -> pa.Table:
    lines = [
        line
        for line in parse_valid_lines(downloads_dir, feeds)
        if all(part in line["archive_path"] for part in path_parts)
    ]
    for line in lines:
        line["file_path"] = f"{line['archive_path']}/{line['member']}"
        if feeds == "weather":
            line["file_path"] = f"Zone{line['station']}.csv"
            line |= {
                name: str(line[name])
                for name in ("drybulbtemperature", "relativehumidity", "windspeed")
            }
    return pa.Table.from_pylist(lines).drop_columns("feed")


def test_plant_prices_are_deduplicated_and_pivoted_on_export(
    spark, downloads_dir, empty_dir, tmp_path
):
    latest_prices_sql = f"""
        SELECT market_id, zone AS plant, ts, lbmp, losses,
            coalesce(congestion, 0) + coalesce(congestion_cut, 0) AS congestion
        FROM ({definition("timed_lines")}) WHERE zone != '' AND ts IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY market_id, zone, ts ORDER BY file_path DESC, line_no DESC) = 1"""
    expected = run_sql(
        empty_dir,
        latest_prices_sql,
        day_ahead_prices=build_feed_table(
            downloads_dir, "damlbmp|realtime", "damlbmp_gen"
        ),
    )
    assert expected.num_rows
    assert_same_rows(
        consolidate_plant_prices(spark, downloads_dir, str(tmp_path)), expected
    )

    exported = {}
    for file in tmp_path.glob("csv/consolidate_plant_prices/*/*.csv"):
        measures, plants, _, *lines = csv.reader(file.read_text().splitlines())
        for time, *cells in lines:
            ts = datetime.fromisoformat(time).astimezone(UTC).replace(tzinfo=None)
            for measure, plant, cell in zip(
                measures[1:], plants[1:], cells, strict=True
            ):
                if cell and "Losses" in measure:
                    exported[int(file.stem), plant, ts] = float(cell)
    rows = (
        expected.select(["market_id", "plant", "ts", "losses"]).drop_null().to_pylist()
    )
    assert exported == {
        (row["market_id"], row["plant"], row["ts"]): row["losses"] for row in rows
    }


def put(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_reads_landed_zip_files_as_downloads(spark, tmp_path):
    put(tmp_path / "7/pal/20170101pal_csv.zip", build_zip(("d.csv", LOADS)))
    downloads_df = read_landed_downloads(spark, str(tmp_path))
    require_columns(downloads_df, SCHEMAS["feed_archives"], "downloads")
    assert downloads_df.select("market_id", "archive_path").collect() == [
        (7, "pal/20170101pal_csv.zip")
    ]


def test_builds_feature_table_from_folders_and_ingests_new_files(spark, tmp_path):
    def build_price_csv(*lines: str) -> bytes:
        return "\n".join(["Time Stamp,LBMP ($/MWHr),Name", *lines]).encode()

    root = tmp_path / "feed files"
    out = tmp_path / "out"
    put(
        root / "7/damlbmp/20170101/b.csv",
        build_price_csv("01/02/2017 00:00,2,CTY", "short"),
    )
    put(
        root / "7/damlbmp/20170101/a.csv",
        build_price_csv("01/02/2017 00:00,1,CTY", "01/02/2017 00:10,3,CTY"),
    )
    put(root / "7/weather/ZoneA.csv", b"HourlyWindSpeed,DATE\n9,2017-01-02T00:05:00")
    put(root / "8/pal/20170101/d.csv", LOADS)
    for ignored_path in (
        "damlbmp/20170101/z.txt",
        "damlbmp/20170101/old/z.csv",
        "damlbmp/20190101/z.csv",
        "damlbmp_gen/20170101/z.csv",
    ):
        put(root / "7" / ignored_path, build_price_csv("01/02/2017 00:00,99,CTY"))

    main(["folders", "--input", str(root), "--output", str(out)])
    features_df = (
        stored(spark, out / "feature_table")
        .orderBy("ts")
        .select("market_id", "forecast_lbmp__cty", "windspeed_a")
    )
    assert features_df.collect() == [(7, 2, None), (7, 2, 9), (7, 3, None)]
    quarantine_df = stored(spark, out / "quarantine/damlbmp_files")
    assert quarantine_df.collect() == [(7, "20170101/b.csv", 3, "field_count", "short")]
    assert (
        stored(spark, out / "reports/missing_month_folders").count() == 2 * 4 * 36 - 2
    )

    put(root / "7/damlbmp/20170201/a.csv", build_price_csv("01/02/2017 00:10,4,CTY"))
    assert column(
        feature_table_from_folders(spark, f"{root}/", str(out)),
        "forecast_lbmp__cty",
        "ts",
    ) == [2, 2, 4]
    with pytest.raises(DataQualityError, match="month folders are missing"):
        feature_table_from_folders(spark, str(root), strict=True)


@pytest.mark.parametrize("size", [1, 200])
def test_chunked_read_preserves_lines_and_line_numbers(spark, tmp_path, size):
    content = build_zip(
        ("long.csv", b"\n".join([LOADS] * 20)),
        ("header.csv", b"Time Stamp"),
        ("empty.csv", b""),
    )
    download = {
        "archive_id": 1,
        "market_id": 1,
        "archive_path": "pal/20170101pal_csv.zip",
        "content": content,
    }
    downloads_df = create_small_dataframe(
        spark,
        [download],
        "archive_id long, market_id long, archive_path string, content binary",
    )
    layout = get_feed_layout(REALTIME_LOADS, DEFAULTS)
    root = tmp_path.as_uri()
    single_chunk_df = extract_chunks(downloads_df)
    assert single_chunk_df.count() == 1
    for chunks_df in (
        extract_chunks(downloads_df, size),
        load_file_chunks(write_members(downloads_df, root), root, size),
    ):
        assert chunks_df.selectExpr("max(length(content))").first()[0] < size + 100
        assert_same_rows(
            parse_files(chunks_df, layout), parse_files(single_chunk_df, layout)
        )


def test_chunks_large_uncompressed_file_with_special_characters_in_name(
    spark, tmp_path
):
    root = tmp_path / "feed files"
    name = "20170101/day 1 (50%) é.csv"
    put(root / "-8/pal" / name, b"\n".join([LOADS] * 20))
    put(root / "-8/pal/20170101/empty.csv", b"")
    folders = FeedFolders(spark, str(root), DEFAULTS.years)
    layout = get_feed_layout(REALTIME_LOADS, DEFAULTS)
    single_chunk_df = folders.pieces(REALTIME_LOADS)
    chunks_df = folders.pieces(REALTIME_LOADS, 200)
    assert single_chunk_df.collect() == [(-8, name, 0, b"\n".join([LOADS] * 20))]
    assert chunks_df.selectExpr("max(length(content))").first()[0] < 300
    assert_same_rows(
        parse_files(chunks_df, layout), parse_files(single_chunk_df, layout)
    )
