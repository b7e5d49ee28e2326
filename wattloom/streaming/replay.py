"""Replay a stored table as a stream, to backfill a streaming job in batches of bounded size."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from wattloom.errors import raise_on_invalid_rows
from wattloom.functions.sql import is_in
from wattloom.sources.store import VersionedFolder
from wattloom.sources.tables import read_table

DEFAULT_NUM_BATCHES = 3
_MIN_ROWS_PER_TASK = 20_000
_SOURCE_METADATA_EXPR = "struct(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS _source"


def _land_new_files(rows: DataFrame, landing: VersionedFolder, batches: int) -> None:
    """Copy rows from new source files to the landing directory, along with a manifest of those files."""
    spark = rows.sparkSession
    new_df = rows.selectExpr("*", _SOURCE_METADATA_EXPR)
    if landing.exists():
        manifest_df = spark.read.parquet(
            *(f"{commit.path}/sources" for commit in landing.history())
        )
        raise_on_invalid_rows(
            manifest_df.join(
                new_df.select("_source").distinct(), "_source", "left_anti"
            ),
            "input files were changed or removed after they were streamed, so the job needs a new output folder",
        )
        new_df = new_df.join(manifest_df, "_source", "left_anti")
    row_count = new_df.count()
    if row_count or not landing.exists():
        files_per_batch = min(
            spark.sparkContext.defaultParallelism,
            ceil(row_count / batches / _MIN_ROWS_PER_TASK),
        )
        with landing.writing() as commit:
            rows_per_file = ceil(row_count / batches / max(files_per_batch, 1))
            new_df.drop("_source").write.option(
                "maxRecordsPerFile", rows_per_file
            ).parquet(f"{commit.path}/rows")
            new_df.select("_source").distinct().write.parquet(f"{commit.path}/sources")


def replay(
    spark: SparkSession, data_dir: str, table: str, out_dir: str, batches: int
) -> DataFrame:
    """Stream an input table, unchanged, in approximately ``batches`` micro-batches.

    The file source reads whole files, so the table is first split into files under ``<out_dir>/landing``. Later runs
    resume from the previous run and ingest any new source files. A run fails if a previously ingested file was
    modified or deleted, because a stream cannot retract rows.
    """
    source_df = read_table(spark, data_dir, table)
    landing = VersionedFolder(spark, f"{out_dir}/landing/{table}")
    _land_new_files(source_df, landing, batches)
    file_count = len(
        spark.read.schema(source_df.schema)
        .parquet(f"{landing.latest().path}/rows")
        .inputFiles()
    )
    reader = spark.readStream.schema(source_df.schema).option(
        "maxFilesPerTrigger", max(ceil(file_count / batches), 1)
    )
    committed_dirs = (commit.path.rpartition("/")[2] for commit in landing.history())
    stream = reader.parquet(f"{landing.path}/*/rows")
    return stream.filter(
        is_in("element_at(split(_metadata.file_path, '/'), -3)", committed_dirs)
    )
