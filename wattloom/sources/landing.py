"""Ingest feeds from landing folders rather than tables, as ZIP downloads or already extracted CSV files."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import WEATHER, Feed
from wattloom.functions.times import from_micros
from wattloom.sources.archives import CHUNK_BYTES, load_file_chunks
from wattloom.sources.folders import Folder


def read_landed_downloads(spark: SparkSession, root: str) -> DataFrame:
    """Read ``<root>/<market_id>/<feed>/*.zip`` as rows of the ``feed_archives`` table."""
    files_df = spark.read.format("binaryFile").load(
        f"{root}/*/*", pathGlobFilter="*.zip"
    )
    return files_df.selectExpr("*", "reverse(split(path, '/')) AS parts").selectExpr(
        "shiftrightunsigned(xxhash64(slice(parts, 1, 3), modificationTime), 1) AS archive_id",
        "bigint(parts[2]) AS market_id",
        "concat(parts[1], '/', parts[0]) AS archive_path",
        f"{from_micros('unix_micros(modificationTime)')} AS landed_at",
        "content",
    )


class FeedFolders:
    """Plain CSV files: ``<root>/<market_id>/<feed>/<YYYYMM01>/*.csv`` and ``<root>/<market_id>/weather/Zone?.csv``.

    The root is listed once, in parallel, on construction. Files that do not match these patterns are never opened.
    """

    def __init__(self, spark: SparkSession, root: str, years: Iterable[int]):
        self._files = spark.read.format("binaryFile").load(
            root, recursiveFileLookup=True, pathGlobFilter="*.csv"
        )
        self._root = Folder(spark, root).uri.rstrip("/")
        depth = len(re.split("/+", self._root))
        self._place = (
            f"regexp_replace(_metadata.file_path, '^([^/]+/+){{{depth}}}', '')"
        )
        self._months = f"({'|'.join(map(str, years))})(0[1-9]|1[0-2])01"

    def catalog(self, feed: Feed) -> DataFrame:
        """List a feed's files without reading: ``market_id``, feed-relative ``file_path``, root-relative ``location``."""
        path_pattern = "Zone[A-Z]" if feed == WEATHER else f"{self._months}/[^/]*"
        depth = 1 if feed == WEATHER else 2
        feed_files_df = self._files.filter(
            f"{self._place} RLIKE '^-?[0-9]+/{feed.archive}/{path_pattern}[.]csv$'"
        )
        return feed_files_df.selectExpr(
            f"bigint(substring_index({self._place}, '/', 1)) AS market_id",
            f"substring_index(path, '/', {-depth}) AS file_path",
            f"substring_index(path, '/', {-depth - 2}) AS location",
        )

    def pieces(self, feed: Feed, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
        """Read a feed's files in bounded chunks, since one weather file covers a market's entire history."""
        return load_file_chunks(
            self.catalog(feed), self._root, chunk_bytes, ["market_id", "file_path"]
        )
