"""Apply streaming micro-batches to a stored table with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import working_tables
from wattloom.sources.store import AppendOnlyTable, KeyedTable

_COMPACT_BEYOND = 100
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def append_idempotently(
    table: AppendOnlyTable, tag: str, rows: Callable[[], DataFrame]
) -> None:
    """Append a batch unless it is already committed, since Spark may retry the last batch after a restart."""
    if not table.is_at(tag):
        table.compact(_COMPACT_BEYOND)
        table.append(rows(), tag)


@contextmanager
def _state_store_config(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily apply state store defaults for configs that the session has not set. A query copies them at startup.

    State never expires in these jobs, so it is stored on disk with RocksDB rather than on the heap.
    """
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.shuffle.partitions": partitions,
    }
    with ExitStack() as stack:
        for key, value in defaults.items():
            if spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                stack.callback(spark.conf.unset, key)
        yield


def _passthrough_batch(batch: DataFrame, tag: str) -> DataFrame:
    return batch


@dataclass(frozen=True)
class TableMaintainer:
    """Incrementally update a keyed table from a stream.

    ``changes`` takes a micro-batch and its commit tag and returns the upserts and deletes to apply to the table.
    """

    stream: DataFrame
    table: KeyedTable
    changes: Callable[[DataFrame, str], DataFrame] = _passthrough_batch
    settings: Settings = DEFAULTS

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        tag = f"batch-{batch_id}"
        if self.table.is_at(tag):
            # Spark only updates streaming state for rows that are read, so a retried batch must still be consumed.
            batch.write.format("noop").mode("append").save()
        with working_tables():
            append_idempotently(self.table, tag, lambda: self.changes(batch, tag))

    def start(self, **trigger_kwargs: Any) -> StreamingQuery:
        """Start or resume the streaming query, passing any keyword arguments to ``DataStreamWriter.trigger``."""
        writer = self.stream.writeStream.outputMode("update").foreachBatch(self._apply)
        writer = writer.option("checkpointLocation", f"{self.table.path}.progress")
        with _state_store_config(
            self.stream.sparkSession, self.settings.state_partitions
        ):
            return (
                writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
            ).start()

    def catch_up(self) -> DataFrame:
        """Process all available data, then stop the query and return the table's contents."""
        self.start(availableNow=True).awaitTermination()
        return self.table.read()
