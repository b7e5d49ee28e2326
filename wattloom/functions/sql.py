"""Helpers for building SQL identifiers and literals and for applying SQL expressions to DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def listed(names: Iterable[str]) -> str:
    """Format column names as a comma-separated list of quoted identifiers."""
    return ", ".join(map(quoted, names))


def literal(value: str | int | float | datetime | timedelta) -> str:
    """Format a Python value as a SQL literal. A datetime becomes a ``timestamp_ntz`` with no time zone conversion."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, timedelta):
        return f"INTERVAL '{value.total_seconds():.6f}' SECOND"
    if isinstance(value, float):
        return f"double('{float(value)!r}')"
    return f"{value}L"


def is_in(value: str, choices: Iterable[str]) -> str:
    """Build an ``IN`` predicate that checks for an exact match with any of the given strings."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def assign(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using SQL expressions over the existing columns."""
    existing_columns = [
        f"{expressions[c]} AS {quoted(c)}" if c in expressions else quoted(c)
        for c in df.columns
    ]
    new_columns = [
        f"{sql} AS {quoted(name)}"
        for name, sql in expressions.items()
        if name not in df.columns
    ]
    return df.selectExpr(*existing_columns, *new_columns)


def aggregate(df: DataFrame, keys: Sequence[str], /, **expressions: str) -> DataFrame:
    """Group by the keys and compute named aggregates, each given as a SQL expression."""
    columns = [expr(f"{sql} AS {quoted(name)}") for name, sql in expressions.items()]
    return df.groupBy(*map(quoted, keys)).agg(*columns)


def select_columns(df: DataFrame, *names: str) -> DataFrame:
    """Select columns by their unquoted names, which may contain periods and spaces."""
    return df.selectExpr(*map(quoted, names))
