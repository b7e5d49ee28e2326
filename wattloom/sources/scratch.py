"""Intermediate tables on shared storage that truncate lineage and survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wattloom.sources.folders import Folder, TemporaryFolder

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """A new folder under ``spark.checkpoint.dir``."""
    return TemporaryFolder(
        spark, f"{_shared_root(spark)}/wattloom-{purpose}-{uuid4().hex}"
    )


def create_working_folder(spark: SparkSession, purpose: str) -> TemporaryFolder:
    """Create a folder that is deleted when the enclosing :func:`working_tables` block or the application exits."""
    folder = create_scratch_folder(spark, purpose)
    if cleanup := _cleanup_stack.get():
        cleanup.callback(folder.remove)
    return folder


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a job's output URI: ``out_dir`` if given, otherwise a scratch folder deleted on application exit."""
    return (
        create_scratch_folder(spark, "output")
        if out_dir is None
        else Folder(spark, out_dir)
    ).uri


def _time_series_parquet_options(df: DataFrame) -> dict[str, str]:
    """Return options that disable dictionary encoding for timestamps and counters, so Parquet v2 delta-encodes them."""
    delta_columns = (
        name for name, dtype in df.dtypes if dtype in ("bigint", "timestamp_ntz")
    )
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false" for name in delta_columns
    }
    return {"compression": "zstd", "parquet.writer.version": "v2", **encoding_options}


def materialize(df: DataFrame, purpose: str, *, series: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. It is kept until :func:`working_tables` or the application exits.

    Spark then knows its actual size, so it broadcasts the table in a join only if it is below
    ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles, splitting skewed keys. Set ``series``
    for tables of ordered numeric data, which benefit from a more compact encoding.
    """
    spark = df.sparkSession
    folder = create_working_folder(spark, purpose)
    df.write.mode("append").options(
        **(_time_series_parquet_options(df) if series else {})
    ).parquet(folder.uri)
    return spark.read.schema(df.schema).parquet(folder.uri)


@contextmanager
def working_tables() -> Iterator[Callable[..., DataFrame]]:
    """Delete the tables materialized within a block or decorated function when it exits.

    A result that outlives the block must be stored elsewhere, or with the yielded :func:`materialize` function.
    """
    outer_context = copy_context()
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup_stack.reset, _cleanup_stack.set(cleanup))
        yield partial(outer_context.run, materialize)
