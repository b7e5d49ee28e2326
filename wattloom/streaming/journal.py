"""Append-only journal of raw feed lines, used to recompute the days affected by each micro-batch.

A late line can change the UTC timestamps of other lines, because the ambiguous hour at the end of DST is resolved
using all lines in a file. This effect is limited to one local calendar day, and duplicates of a timestamp also fall
on the same day. Applying the batch logic to an affected day's lines therefore exactly matches a full recompute.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wattloom.feeds import LOAD_FORECASTS, Feed
from wattloom.functions.names import normalize_zone
from wattloom.functions.sql import assign, literal, is_in
from wattloom.operators.changes import compute_changes
from wattloom.operators.reshape import union_by_name
from wattloom.plans.lines import market_clock
from wattloom.settings import Settings
from wattloom.sources.scratch import materialize
from wattloom.sources.store import AppendOnlyTable, KeyedTable, day_range_predicate
from wattloom.streaming.upkeep import TableMaintainer, append_idempotently


def build_journal_stream(
    streams: Mapping[Feed, DataFrame], settings: Settings
) -> DataFrame:
    """Union the feeds into one stream, adding ``feed``, ``zone`` and local ``day`` columns.

    Lines with a null timestamp or an unknown zone are dropped, as they can never affect the output.
    """
    tagged_streams = []
    for feed, lines in streams.items():
        if feed != LOAD_FORECASTS:
            lines = (
                assign(lines, zone=normalize_zone("name"))
                .filter(is_in("zone", settings.zones))
                .drop("ptid")
            )
        tagged_streams.append(
            assign(
                lines.dropna(subset=["time_stamp"]),
                feed=literal(feed.table),
                day="date(time_stamp)",
            )
        )
    return union_by_name(tagged_streams)


def filter_by_feed(lines: DataFrame, feed: Feed) -> DataFrame:
    return lines.filter(f"feed = {literal(feed.table)}")


def with_local_day(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add ``day``, the market-local date of ``ts``, which matches the journal's ``day`` column."""
    return assign(rows, day=f"date({market_clock(settings).to_local('ts')})")


@dataclass(frozen=True)
class SeriesDays:
    """A set of (series, day) keys, with a date range predicate that lets scans skip other days."""

    rows: DataFrame
    in_range: str

    @classmethod
    def stored(cls, rows: DataFrame) -> SeriesDays:
        return cls(rows, day_range_predicate(rows))

    def read(self, table: AppendOnlyTable) -> DataFrame:
        """Read the rows of ``table`` that match these (series, day) keys."""
        return table.read(self.in_range, self.rows)


class Journal:
    """Append-only log of the source lines for a maintained table."""

    def __init__(self, table: KeyedTable, series: Sequence[str]):
        self.lines = AppendOnlyTable(table.spark, f"{table.path}.lines", "day")
        self._series = series

    def record(self, batch_df: DataFrame, tag: str) -> SeriesDays:
        """Append a batch idempotently and return the affected (series, day) keys."""
        append_idempotently(self.lines, tag, lambda: batch_df)
        affected_days_df = (
            self.lines.last_written().select(*self._series, "day").distinct()
        )
        return SeriesDays.stored(materialize(affected_days_df, "days"))


def maintain_by_affected_days(
    lines: DataFrame,
    table: KeyedTable,
    series: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    settings: Settings,
) -> TableMaintainer:
    """Maintain a table by recomputing the days affected by each batch.

    The output of ``transform`` for a series and ``day`` must depend only on that day's lines.
    """
    journal = Journal(table, series)

    def process_batch(batch_df: DataFrame, tag: str) -> DataFrame:
        affected_days = journal.record(batch_df, tag)
        recomputed_df = transform(affected_days.read(journal.lines))
        return (
            compute_changes(
                recomputed_df, affected_days.read(table), [*table.keys, "day"]
            )
            if table.exists()
            else recomputed_df
        )

    return TableMaintainer(lines, table, process_batch, settings)
