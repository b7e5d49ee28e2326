"""Parquet tables with atomic commits, so readers never see partial writes.

Every write goes to a new versioned folder and is committed by adding a marker file. Nothing is overwritten
or deleted, so a failure at any point leaves the previous state readable, even on object stores.
``obsolete`` lists the folders that a retention job may remove. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import batched, pairwise, product
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattloom.functions.sql import assign, literal, select_columns, quoted
from wattloom.operators.changes import DELETED
from wattloom.operators.dedup import keep_last
from wattloom.session import run_concurrently
from wattloom.sources.folders import Folder

_VERSION_COLUMN = "_version"
_MARKER, _SCHEMA = "_COMMITTED", "_schema.json"
_WHOLE = "whole"
_CHANGES = "changes"
_SINCE = "since"
_MAX_RANGES = 32

Partitions = Sequence[str] | Mapping[str, Sequence[str]]
"""The partition columns, or a mapping from each partition column to all its possible values as path-safe strings.

When the values are known, each partition is written separately, which avoids sorting all rows.
"""


class Commit(NamedTuple):
    """A committed write. ``tag`` identifies its input, so that duplicate writes can be detected."""

    version: int
    kind: str
    tag: str
    path: str

    @property
    def since(self) -> int:
        """The oldest version that this commit covers."""
        if self.kind.startswith(_SINCE):
            return int(self.kind.removeprefix(_SINCE))
        return 1 if self.kind == _WHOLE else self.version


class VersionedFolder:
    """A folder of versioned writes, where the latest commit is the current version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.uri

    def _writes(self) -> Iterator[Commit]:
        for name in reversed(self._folder.names()):
            version, kind, _, *tag_parts = name.split("-")
            yield Commit(int(version), kind, "-".join(tag_parts), f"{self.path}/{name}")

    def _is_finished(self, commit: Commit) -> bool:
        return self._folder.holds(f"{commit.path}/{_MARKER}")

    def history(self) -> Iterator[Commit]:
        """Return the committed writes, newest first."""
        return filter(self._is_finished, self._writes())

    def latest(self) -> Commit | None:
        return next(self.history(), None)

    def exists(self) -> bool:
        return self.latest() is not None

    def is_at(self, tag: str) -> bool:
        """Return whether the latest commit has this tag."""
        return (latest := self.latest()) is not None and latest.tag == tag

    def next_version(self) -> int:
        return latest.version + 1 if (latest := self.latest()) else 1

    def current(self) -> list[Commit]:
        """Return the commits that have not been superseded, newest first."""
        commits = []
        for commit in self._writes():
            if (
                not commits or commit.version < commits[-1].since
            ) and self._is_finished(commit):
                commits.append(commit)
        if not commits:
            raise FileNotFoundError(f"nothing finished at {self.path}")
        return commits

    def obsolete(self) -> list[str]:
        """Return the folders of superseded and uncommitted writes. Call only when no write is in progress."""
        current_paths = {commit.path for commit in self.current()}
        return [
            path
            for name in self._folder.names()
            if (path := f"{self.path}/{name}") not in current_paths
        ]

    @contextmanager
    def writing(self, tag: str = "", kind: str = _WHOLE) -> Iterator[Commit]:
        """Yield a pending commit with a new path to write to, and commit it if the block exits without an error."""
        version = self.next_version()
        name = f"{version:010d}-{kind}-{uuid4().hex[:8]}" + (f"-{tag}" if tag else "")
        yield Commit(version, kind, tag, f"{self.path}/{name}")
        self._folder.write_text(f"{name}/{_MARKER}", "")


def _write_partition(df: DataFrame, path: str, values: Mapping[str, str]) -> None:
    partition_df = df.filter(
        " AND ".join(
            f"{quoted(column)} = {literal(value)}" for column, value in values.items()
        )
    )
    partition_df.drop(*values).write.parquet(
        "/".join([path, *(f"{column}={value}" for column, value in values.items())])
    )


def _write_parquet(df: DataFrame, path: str, partition_by: Partitions = ()) -> None:
    """Write the data and its schema, since partition paths lose column types and there may be no partitions at all."""
    if isinstance(partition_by, Mapping):
        partition_specs = (
            dict(zip(partition_by, values))
            for values in product(*partition_by.values())
        )
        run_concurrently(
            df.sparkSession,
            *(
                partial(_write_partition, df, path, values)
                for values in partition_specs
            ),
        )
        Folder(df.sparkSession, path).write_text("_SUCCESS", "")
    else:
        df.write.partitionBy(*partition_by).parquet(path)
    Folder(df.sparkSession, path).write_text(_SCHEMA, df.schema.json())


def _read_parquet(
    spark: SparkSession,
    commits: Sequence[Commit],
    predicate: str = "true",
    among: DataFrame | None = None,
) -> DataFrame:
    schema = StructType.fromJson(
        json.loads(Folder(spark, commits[0].path).read_text(_SCHEMA))
    )
    df = (
        spark.read.schema(schema)
        .parquet(*(commit.path for commit in commits))
        .filter(predicate)
    )
    return select_columns(
        df if among is None else df.join(among, among.columns, "left_semi"),
        *schema.names,
    )


def day_range_predicate(
    days_df: DataFrame, time: str = "day", dtype: str = "date"
) -> str:
    """Build a SQL predicate matching a date or timestamp column to each ``day``, using ranges that can be pushed down.

    If there are too many gaps between the days, only the widest are excluded, so callers still need an exact filter.
    """
    epoch_days = sorted(
        day
        for (day,) in days_df.selectExpr("unix_date(day)").dropna().distinct().collect()
    )
    gaps = sorted(
        (gap for gap in pairwise(epoch_days) if gap[1] - gap[0] > 1),
        key=lambda gap: gap[0] - gap[1],
    )
    bounds = sorted(
        [
            *epoch_days[:1],
            *epoch_days[-1:],
            *(day for gap in gaps[: _MAX_RANGES - 1] for day in gap),
        ]
    )

    def day_start_sql(day: int) -> str:
        return f"cast(date_from_unix_date({day}) AS {dtype})"

    ranges = (
        f"{time} >= {day_start_sql(first)} AND {time} < {day_start_sql(last + 1)}"
        for first, last in batched(bounds, 2)
    )
    return f"({' OR '.join(ranges) or 'false'})"


class StoredTable(VersionedFolder):
    """A table where each write is a full snapshot that replaces the previous one."""

    def replace(
        self,
        df: DataFrame,
        partition_by: Partitions = (),
        tag: str = "",
        along_with: Sequence[Callable[[], object]] = (),
    ) -> DataFrame:
        """Write ``df`` as the table's new snapshot and return it as read back from storage.

        The actions in ``along_with``, such as writing a report, run concurrently. The snapshot is committed
        only after they have also succeeded.
        """
        with self.writing(tag) as commit:
            run_concurrently(
                self.spark,
                lambda: _write_parquet(df, commit.path, partition_by),
                *along_with,
            )
        return _read_parquet(self.spark, [commit])

    def read(self) -> DataFrame:
        """Read the current snapshot. Filters on partition columns benefit from partition pruning."""
        return _read_parquet(self.spark, self.current())


class PublishedTable:
    """A plain Parquet table at a stable path, for external tools to read.

    Each new version is written to a staging folder and then renamed into place. The previous version is kept under
    ``<path>.history``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.uri

    def replace(self, df: DataFrame, partition_by: Partitions = ()) -> None:
        if self._folder.exists() and not self._folder.holds(_SCHEMA):
            raise FileExistsError(f"{self.path} exists, and is not a published table")
        staging_path = f"{self.path}.history/{uuid4().hex}"
        _write_parquet(df, staging_path, partition_by)
        if self._folder.exists():
            self._folder.move_to(f"{staging_path}-replaced")
        Folder(self.spark, staging_path).move_to(self.path)

    def read(self) -> DataFrame:
        return _read_parquet(self.spark, [Commit(1, _WHOLE, "", self.path)])


class AppendOnlyTable(VersionedFolder):
    """A table where each write appends rows. Files are sorted by ``time`` to enable data skipping by day."""

    def __init__(self, spark: SparkSession, path: str, time: str | None = None):
        super().__init__(spark, path)
        self._time = time

    def append(self, df: DataFrame, tag: str = "") -> None:
        self._write(df, tag, _CHANGES)

    def read(
        self, predicate: str = "true", among: DataFrame | None = None
    ) -> DataFrame:
        """Read all rows, optionally filtered by ``predicate`` and a semi join with ``among``."""
        return _read_parquet(self.spark, self.current(), predicate, among)

    def last_written(self) -> DataFrame:
        """Read only the rows of the latest commit."""
        return _read_parquet(self.spark, self.current()[:1])

    def compact(self, max_commits: int = 1) -> None:
        """Compact the newest commits into one if a read spans more than ``max_commits`` folders.

        Compaction is size-tiered: an older commit is included only once the newer ones add up to its size, so each
        row is rewritten a logarithmic number of times and large historical commits are left untouched.
        """
        commits = self.current() if self.exists() else []
        if len(commits) <= max_commits:
            return
        sizes = [Folder(self.spark, commit.path).state()[1] for commit in commits]
        merge_count = max(len(commits) // 2, 2)
        while merge_count < len(commits) and sizes[merge_count] <= sum(
            sizes[:merge_count]
        ):
            merge_count += 1
        merged_df = self._merged(commits[:merge_count])
        repartitioned_df = (
            merged_df.repartitionByRange(self._time) if self._time else merged_df
        )
        with self.writing(
            "compacted", f"{_SINCE}{commits[merge_count - 1].since}"
        ) as commit:
            _write_parquet(self._in_order(repartitioned_df), commit.path)

    def _merged(
        self,
        commits: Sequence[Commit],
        predicate: str = "true",
        among: DataFrame | None = None,
    ) -> DataFrame:
        return _read_parquet(self.spark, commits, predicate, among)

    def _in_order(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(self._time) if self._time else df

    def _write(self, df: DataFrame, tag: str, kind: str) -> None:
        with self.writing(tag, kind) as commit:
            _write_parquet(self._in_order(df), commit.path)


class KeyedTable(AppendOnlyTable):
    """A merge-on-read table with one row per key. Appended rows are upserts, or deletes if ``DELETED`` is true.

    Writes store only the changes, and reads keep the latest row per key. If the rows form dense series, ``along``
    names the key that orders them; reads then compare versions in packed weekly batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        time: str | None = None,
        along: str | None = None,
    ):
        super().__init__(spark, path, time)
        self.keys, self._along = list(keys), along

    def replace(self, df: DataFrame) -> None:
        """Replace the table's entire contents with ``df``."""
        self._write(df, "", _WHOLE)

    def read(
        self, predicate: str = "true", among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``predicate`` and a semi join with ``among``.

        Both filters may only use columns determined by the key. They are applied before deduplication, so a
        selective read shuffles little data and skips files using their statistics.
        """
        return (
            self._merged(self.current(), predicate, among)
            .filter(f"NOT {DELETED}")
            .drop(DELETED, _VERSION_COLUMN)
        )

    def _merged(
        self,
        commits: Sequence[Commit],
        predicate: str = "true",
        among: DataFrame | None = None,
    ) -> DataFrame:
        df = super()._merged(commits, predicate, among)
        return (
            keep_last(df, self.keys, [_VERSION_COLUMN], time=self._along)
            if len(commits) > 1
            else df
        )

    def _write(self, df: DataFrame, tag: str, kind: str) -> None:
        deleted_expr = DELETED if DELETED in df.columns else "false"
        super()._write(
            assign(
                df,
                **{DELETED: deleted_expr, _VERSION_COLUMN: f"{self.next_version()}L"},
            ),
            tag,
            kind,
        )
