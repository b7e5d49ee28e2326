"""Synthetic ZIP downloads, including corrupt and malicious ones, and a pure Python reference parser."""

from __future__ import annotations

import csv
import io
import math
import re
import warnings
import zipfile
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LOADS = (
    '\ufeff"Time Stamp","Load",Name,Extra,PTID,Load\r\n'
    '01/02/2017 00:00,1.5,"A, ""B""",x,7,9\r\n'
    "\r\n"
    "01/02/2017 00:05:00,n/a,,x,7.0,9\r\n"
    "01/02/2017 00:10,1\r\n"
    "02/30/2017 00:10,1,A,x,7,9\r\n"
    "2017-03-12T02:30:00,-1e2, UPLAND ,x,,9"
).encode()
FORECASTS = b"Total,C.T.Y.,cty,lake vl.\n01/02/2017 00:00,1,2,3\n"


def build_zip(*members: tuple[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive, warnings.catch_warnings(
        action="ignore"
    ):
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_downloads(output_dir: Path, source_dir: str) -> str:
    """Write the downloads from ``source_dir`` and the synthetic ones to ``output_dir``."""
    malicious_members = [
        (name, name.encode())
        for name in (
            "../../../../out.txt",
            "/abs.txt",
            "..",
            "a",
            "a/b",
            "n" * 300,
            "x.gz",
        )
    ]
    valid_zip = build_zip(
        ("d.csv", b"replaced"),
        ("folder/", b""),
        ("d.csv", LOADS),
        ("empty.csv", b""),
        *malicious_members,
    )
    loads_path = "pal/20170101pal_csv.zip"
    downloads = [
        (loads_path, 2, build_zip(("older.csv", LOADS))),
        (loads_path, 2, valid_zip),
        (loads_path, 1, build_zip(("oldest.csv", LOADS))),
        (loads_path, 3, valid_zip[:-30]),
        (loads_path, 4, valid_zip.replace(b"UPLAND", b"UPLANE")),
        (loads_path, 5, None),
        ("pal/20170201pal_csv.zip", 1, b"<html>Not found</html>"),
        ("pal/20170301pal_csv.zip", 1, build_zip(("d.csv", LOADS))),
        ("pal/20170301pal_csv.zip", 2, build_zip()),
        ("pal/20190101pal_csv.zip", 1, build_zip(("d.csv", LOADS))),
        ("../pal.zip", 1, build_zip(("d.txt", b"x"))),
        ("isolf/20170101isolf_csv.zip", 1, build_zip(("f.csv", FORECASTS))),
    ]
    rows = [
        {
            "archive_id": i,
            "market_id": 1,
            "archive_path": path,
            "landed_at": datetime(2019, 1, day),
            "content": content,
        }
        for i, (path, day, content) in enumerate(downloads)
    ]
    source_table = pq.read_table(f"{source_dir}/feed_archives.parquet")
    pq.write_table(
        pa.Table.from_pylist(rows + source_table.to_pylist(), source_table.schema),
        output_dir / "feed_archives.parquet",
    )
    return str(output_dir)


def read_zip_members(content: bytes | None) -> dict[str, bytes] | None:
    """Return the archive's file contents by name, or None if it is unreadable."""
    with suppress(zipfile.BadZipFile), zipfile.ZipFile(
        io.BytesIO(content or b"")
    ) as archive:
        return {
            name: archive.read(name)
            for name in archive.namelist()
            if not name.endswith("/")
        }
    return None


def read_downloads(data_dir: str) -> list[dict]:
    rows = pq.read_table(f"{data_dir}/feed_archives.parquet").to_pylist()
    return sorted(rows, key=lambda row: (row["landed_at"], row["archive_id"]))


def get_selected_members(data_dir: str) -> list[dict]:
    readable_downloads = [
        row
        for row in read_downloads(data_dir)
        if read_zip_members(row["content"]) is not None
    ]
    latest_downloads = {
        (row["market_id"], row["archive_path"]): row for row in readable_downloads
    }
    return [
        {**row, "member": name, "content": content}
        for row in latest_downloads.values()
        for name, content in read_zip_members(row["content"]).items()
    ]


def parse_csv_rows(content: bytes) -> list[list[str]]:
    return list(csv.reader(re.split("\r?\n", content.decode("utf-8-sig"))))


def decimal(text: str) -> float | None:
    with suppress(ValueError):
        if text.isascii() and math.isfinite(float(text)):
            return float(text)
    return None


def integer(text: str) -> int | None:
    return int(text) if text.isdigit() else None


def _time(text: str) -> datetime | None:
    for fmt in ("%m/%d/%Y %H:%M", "%m/%d/%Y %H:%M:%S", "%Y-%m-%dT%H:%M:%S"):
        with suppress(ValueError):
            return datetime.strptime(text, fmt)
    return None


ZONAL_FIELDS = {"name": ("Name", str), "ptid": ("PTID", integer)}
FIELDS = {
    "damlbmp|realtime": {
        **ZONAL_FIELDS,
        "lbmp": ("LBMP ($/MWHr)", decimal),
        "losses": ("Marginal Cost Losses ($/MWHr)", decimal),
        "congestion": ("Marginal Cost Congestion ($/MWHr)", decimal),
        "congestion_cut": ("Marginal Cost Congestion ($/MWH", decimal),
    },
    "pal": {
        "time_zone": ("Time Zone", str),
        **ZONAL_FIELDS,
        "load_mw": ("Load", decimal),
    },
    "isolf": {zone: (zone, decimal) for zone in ("cty", "lakevl", "upland", "total")},
    "weather": {
        name.lower(): (f"Hourly{name}", decimal)
        for name in ("DryBulbTemperature", "RelativeHumidity", "WindSpeed")
    },
}


def parse_valid_lines(data_dir: str, feed_pattern: str) -> Iterator[dict]:
    """Yield a typed record for each valid CSV line in the feeds matching ``feed_pattern``, a key of ``FIELDS``."""
    path_pattern = (
        r"weather/stations.zip/stations/Zone[A-Z]\.csv"
        if feed_pattern == "weather"
        else rf"({feed_pattern})/201[678].*\.csv"
    )
    for file in get_selected_members(data_dir):
        if not re.fullmatch(path_pattern, f"{file['archive_path']}/{file['member']}"):
            continue
        header, *lines = parse_csv_rows(file.pop("content"))
        if feed_pattern == "isolf":
            header = [re.sub("[ .]", "", name).lower() for name in header]
        if feed_pattern != "weather":
            header = ["DATE", *header[1:]]
        for line_no, line in enumerate(lines, 2):
            raw_values = dict(zip(header[::-1], line[::-1]))
            if len(line) == len(header) and (
                timestamp := _time(raw_values.get("DATE", ""))
            ):
                values = {
                    c: parse(raw_values[name]) if raw_values.get(name) else None
                    for c, (name, parse) in FIELDS[feed_pattern].items()
                }
                source = {
                    "feed": file["archive_path"].split("/")[0],
                    "station": file["member"][-5],
                }
                yield {
                    **file,
                    **source,
                    "line_no": line_no,
                    "time_stamp": timestamp,
                    **values,
                }
