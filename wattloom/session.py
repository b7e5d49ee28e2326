"""Spark session helpers."""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# The JVM does not JIT-compile methods above this size, and whole-stage codegen on a wide table can exceed it. With the
# limit set, Spark falls back to per-operator execution, whose smaller methods are compiled.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_COMPILED_BYTES = "8000"
# With any limit below the maximum, Spark recomputes the Arrow batch size after every row, which costs more than
# writing the row.
_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_ANY_BYTES = str(2**31 - 1)
_USUAL_BYTES = str(64 << 20)


def create_local_session(
    cores: int | str = "*",
    app_name: str = "wattloom",
    config: Mapping[str, str] | None = None,
) -> SparkSession:
    """Create a local-mode session. On a cluster, let spark-submit configure the session instead."""
    defaults = {
        "spark.driver.memory": "8g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.shuffle.partitions": str(os.cpu_count() if cores == "*" else cores),
        # Split even small files, and enlarge the codegen cache so the next job can reuse code from a job's many stages.
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        _METHOD_LIMIT: _COMPILED_BYTES,
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    return builder.config(map={**defaults, **(config or {})}).getOrCreate()


def get_or_create_session() -> SparkSession:
    """Return the session configured by spark-submit, falling back to the active session or a new local one."""
    if "PYSPARK_GATEWAY_PORT" not in os.environ:
        return SparkSession.getActiveSession() or create_local_session()
    spark = SparkSession.builder.getOrCreate()
    limit_codegen_method_size(spark)
    return spark


def limit_codegen_method_size(spark: SparkSession) -> None:
    """Cap generated methods at the JVM's JIT compilation size limit, unless a limit is already configured."""
    spark.conf.set(_METHOD_LIMIT, spark.conf.get(_METHOD_LIMIT, _COMPILED_BYTES))


def disable_arrow_byte_limit(spark: SparkSession) -> None:
    """Limit Arrow batches by row count only, unless a byte limit is already configured. Intended for narrow rows."""
    spark.conf.set(_BATCH_LIMIT, spark.conf.get(_BATCH_LIMIT, _ANY_BYTES))


def set_arrow_byte_limit(
    spark: SparkSession, max_bytes: int | str = _USUAL_BYTES
) -> None:
    """Set the session's Arrow batch byte limit for potentially large rows, unless a custom limit is configured."""
    if spark.conf.get(_BATCH_LIMIT, _ANY_BYTES) in (_ANY_BYTES, _USUAL_BYTES):
        spark.conf.set(_BATCH_LIMIT, max_bytes)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], max_workers: int = 16
) -> list[Any]:
    """Run independent Spark actions concurrently so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks that call them, so executors don't need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, such as model coefficients. Uses Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan by ``keys`` if it has fewer partitions than cores. Large inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores, *keys) if df.rdd.getNumPartitions() < cores else df


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by the SQL expressions ``keys``, using the larger of the core and shuffle partition counts.

    Without an explicit count, Spark would size the partitions for the small pre-explode input.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )
    return df.repartition(num_partitions, *map(expr, keys))
