"""Validate and deduplicate ZIP downloads, and extract their members as rows or files.

Python only opens one archive or file at a time inside a task; deduplication and parsing stay in Spark. Members are
extracted to ``<root>/<market>/<feed>/<month>/<archive_id>/``, with the month omitted for weather. A download's
folder is immutable once complete, and the catalog returned by :func:`write_members` identifies the current ones.
"""

from __future__ import annotations

import hashlib
import io
import json
import re
import zipfile
from collections.abc import Iterator, Sequence
from typing import IO
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame

from wattloom.operators.dedup import keep_last
from wattloom.session import pickle_module_by_value
from wattloom.sources.files import TaskFiles, expand_rows

pickle_module_by_value(__name__)

ARCHIVE_KEYS = ("market_id", "archive_path")
MEMBER_KEYS = (*ARCHIVE_KEYS, "member")
DOWNLOAD_ORDER = ("landed_at", "archive_id")
CHUNK_BYTES = 1 << 20

_MAX_NAME_LENGTH = 200
_MEMBER_SCHEMA = "market_id bigint, archive_path string, member string"
_CHUNK_SCHEMA = "skipped_lines bigint, content binary"


def _iter_members(content: bytes) -> Iterator[tuple[str, IO[bytes]]]:
    """Yield each member's stored name and open stream, one at a time. Duplicate names use the last entry."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        entries = {
            entry.orig_filename: entry
            for entry in archive.infolist()
            if not entry.filename.endswith("/")
        }
        for name, entry in entries.items():
            with archive.open(entry) as member:
                yield name, member


def _iter_csv_chunks(file: IO[bytes], chunk_bytes: int) -> Iterator[dict]:
    """Split a CSV file on line boundaries into chunks of about ``chunk_bytes``, repeating the header in each."""
    header, skipped_lines = file.readline(), 0
    while lines := file.read(chunk_bytes) + file.readline():
        yield {"skipped_lines": skipped_lines, "content": header + lines}
        skipped_lines += lines.count(b"\n")


def _get_archive_error(content: bytes | None) -> str | None:
    if not content:
        return "no content"
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for entry in archive.infolist():
                with archive.open(entry) as member:
                    while member.read(1 << 20):
                        pass
    except MemoryError:
        raise
    except Exception as error:
        # Corrupt archives raise many different exception types, from zipfile, struct and each decompressor.
        return f"{type(error).__name__}: {error}"
    return None


def validate_downloads(downloads: DataFrame) -> DataFrame:
    """Return each download's metadata and a ``fault``, which is null for a valid ZIP whose members all extract."""
    schema = "archive_id bigint, market_id bigint, archive_path string, landed_at timestamp_ntz, fault string"
    return expand_rows(
        downloads,
        lambda download: [{"fault": _get_archive_error(download["content"])}],
        schema,
    )


def get_latest_valid_downloads(validated_df: DataFrame) -> DataFrame:
    """Return the most recently landed valid download for each market and archive path."""
    return keep_last(
        validated_df.filter("fault IS NULL").drop("fault"), ARCHIVE_KEYS, DOWNLOAD_ORDER
    )


def extract_members(downloads: DataFrame, first_lines: bool = False) -> DataFrame:
    """Return one row per member of valid downloads, with its full ``content`` or only its first line."""

    def iter_member_rows(download: dict) -> Iterator[dict]:
        for name, file in _iter_members(download["content"]):
            yield {
                "member": name,
                "content": file.readline() if first_lines else file.read(),
            }

    return expand_rows(downloads, iter_member_rows, f"{_MEMBER_SCHEMA}, content binary")


def extract_chunks(downloads: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Extract the members of valid downloads in bounded chunks, regardless of their decompressed size.

    A chunk's ``content`` is the header plus complete lines; ``skipped_lines`` counts the data lines before them.
    """

    def iter_chunk_rows(download: dict) -> Iterator[dict]:
        for name, file in _iter_members(download["content"]):
            yield from (
                {"member": name} | chunk
                for chunk in _iter_csv_chunks(file, chunk_bytes)
            )

    return expand_rows(downloads, iter_chunk_rows, f"{_MEMBER_SCHEMA}, {_CHUNK_SCHEMA}")


def encode_path_segment(name: str) -> str:
    """Encode any string as a single, unique path segment, so names from the data cannot cause path traversal."""
    segment = quote(name, safe="")
    if not segment.strip(".") or len(segment) > _MAX_NAME_LENGTH:
        return "+" + hashlib.sha256(name.encode()).hexdigest()
    return segment


def _download_folder(download: dict) -> str:
    feed, _, file_name = download["archive_path"].partition("/")
    month = re.findall(r"^[0-9]{8}", file_name)
    return "/".join(
        [
            str(download["market_id"]),
            encode_path_segment(feed),
            *month,
            str(download["archive_id"]),
        ]
    )


def _unpack_download(download: dict, files: TaskFiles) -> list[dict]:
    folder = _download_folder(download)
    manifest_path = f"{folder}.json"
    if files.exists(manifest_path):
        return json.loads(files.read(manifest_path))
    # Concurrent attempts use separate temp files. A restart reuses, and so cleans up, one left by an interrupted run.
    temp_path = f"_drafts/{download['archive_id']}-{TaskContext.get().attemptNumber()}"
    manifest = []
    for name, file in _iter_members(download["content"]):
        location = f"{folder}/{encode_path_segment(name)}"
        digest = hashlib.sha256()
        size = 0
        with files.writing(location, temp_path) as target:
            while data := file.read(CHUNK_BYTES):
                digest.update(data)
                size += target.write(data)
        manifest.append(
            {
                "member": name,
                "size_bytes": size,
                "sha256": digest.hexdigest(),
                "location": location,
            }
        )
    files.put(manifest_path, json.dumps(manifest).encode(), temp_path)
    return manifest


def write_members(downloads: DataFrame, root: str) -> DataFrame:
    """Return a catalog of the members of valid downloads. Evaluating it writes each member to its ``location``.

    A manifest next to a download's folder marks it as complete, so retries and restarts skip it.
    """
    files = TaskFiles(root)
    schema = (
        "market_id bigint, archive_path string, member string, archive_id bigint, "
        "size_bytes bigint, sha256 string, location string"
    )
    return expand_rows(
        downloads, lambda download: _unpack_download(download, files), schema
    )


def retire_members(downloads: DataFrame, out_dir: str) -> None:
    """Move the downloads' extracted files from ``<out_dir>/files`` to the same relative paths under ``retired``.

    Only files listed in a download's manifest are moved, and none are deleted. The manifest moves first, so an
    interrupted run never leaves a download marked complete with files missing, and a rerun finishes the move.
    """
    files = TaskFiles(out_dir)

    def move_to_retired(location: str) -> None:
        if files.exists(f"files/{location}"):
            files.move(f"files/{location}", f"retired/{location}")

    def retire_download(download: dict) -> list[dict]:
        manifest_path = f"{_download_folder(download)}.json"
        move_to_retired(manifest_path)
        for member in json.loads(files.read(f"retired/{manifest_path}")):
            move_to_retired(member["location"])
        return []

    expand_rows(
        downloads.select(*ARCHIVE_KEYS, "archive_id"),
        retire_download,
        "archive_id bigint",
    ).count()


def load_file_chunks(
    catalog: DataFrame,
    root: str,
    chunk_bytes: int = CHUNK_BYTES,
    keys: Sequence[str] = MEMBER_KEYS,
) -> DataFrame:
    """Read the catalog's files in chunks like :func:`extract_chunks`, with the ``keys`` that identify each file.

    Tasks open files directly by ``location``, which avoids directory listings.
    """
    files = TaskFiles(root)

    def iter_chunk_rows(entry: dict) -> Iterator[dict]:
        with io.BufferedReader(files.open(entry["location"])) as file:
            yield from _iter_csv_chunks(file, chunk_bytes)

    return expand_rows(
        catalog.select(*keys, "location"),
        iter_chunk_rows,
        f"{catalog.select(*keys).schema.toDDL()}, {_CHUNK_SCHEMA}",
    )
