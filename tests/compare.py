"""Run SQL definitions in DuckDB, and compare tables regardless of row order."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, partial
from inspect import signature
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wattloom.definitions import definition
from wattloom.session import run_concurrently
from wattloom.sources.store import StoredTable
from wattloom.sources.tables import SCHEMAS


def run_sql(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run a query over a data folder's input tables and any further ones."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            if (file := Path(data_dir, f"{table}.parquet")).exists():
                connection.read_parquet(str(file)).create_view(table)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


@cache
def defined(name: str, data_dir: str) -> pa.Table:
    """The result of a SQL definition."""
    return run_sql(data_dir, definition(name))


def run_jobs_concurrently(
    spark: SparkSession, jobs: Sequence[Callable], *arguments, **options
) -> dict[str, pd.DataFrame]:
    """The results of jobs by their names. They run side by side, as on small tables one leaves most cores idle."""

    def run(job: Callable) -> tuple[str, pd.DataFrame]:
        accepted = {
            name: value
            for name, value in options.items()
            if name in signature(job).parameters
        }
        return job.__name__, job(spark, *arguments, **accepted).toArrow().to_pandas()

    return dict(run_concurrently(spark, *(partial(run, job) for job in jobs)))


def stored(spark: SparkSession, path: Path) -> DataFrame:
    return StoredTable(spark, str(path)).read()


def unfilled_features(data_dir: str) -> pa.Table:
    """What a report on features that stay null must hold."""
    counts = defined("null_counts", data_dir)
    return counts.filter(pc.field("nulls_after_fill") > 0).select(
        ["market_id", "row_count", "feature", "nulls"]
    )


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """The physical plans of all tables that are written meanwhile, in any thread."""
    plans, write = [], DataFrameWriter.parquet

    def recording(writer: DataFrameWriter, *arguments) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        write(writer, *arguments)

    with patch.object(DataFrameWriter, "parquet", recording):
        yield plans


def to_arrow_like(df: DataFrame, rows: Iterable[dict]) -> pa.Table:
    """The rows as a table with the DataFrame's columns and types."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(df.schema))


def column(df: DataFrame, name: str, *order: str) -> list:
    """One column's values, sorted by other columns."""
    return [row[name] for row in df.orderBy(*order).collect()]


def _in_order(table: pa.Table) -> pa.Table:
    flat = [field for field in table.schema if not pa.types.is_list(field.type)]
    exact_first = sorted(flat, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in exact_first])


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Equal column names, types and rows; doubles may differ by rounding."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual, expected = _in_order(actual), _in_order(expected)
    for name in actual.column_names:
        got, want = actual[name].combine_chunks(), expected[name].combine_chunks()
        while pa.types.is_list(got.type):
            assert pc.list_value_length(got).equals(
                pc.list_value_length(want)
            ), f"lengths in {name}"
            got, want = got.flatten(), want.flatten()
        assert got.type == want.type, f"{name} is {got.type}, not {want.type}"
        assert got.is_null().equals(want.is_null()), f"nulls in {name}"
        got, want = (
            values.drop_null().to_numpy(zero_copy_only=False) for values in (got, want)
        )
        if got.dtype.kind == "f":
            np.testing.assert_allclose(
                got, want, rtol=tolerance, atol=tolerance, equal_nan=False, err_msg=name
            )
        else:
            np.testing.assert_array_equal(got, want, err_msg=name)
