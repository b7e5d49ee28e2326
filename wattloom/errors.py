"""Exceptions for invalid data, as opposed to invalid arguments."""

from __future__ import annotations

from pyspark.sql import DataFrame


class SchemaError(ValueError):
    """Raised when an input table is missing a column or has a column of the wrong type."""


class DataQualityError(ValueError):
    """Raised in strict mode for rows that would otherwise be quarantined or reported."""


def raise_on_invalid_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise :class:`DataQualityError` with a few sample rows if ``invalid_df`` is not empty."""
    sample_rows = invalid_df.take(3)
    if sample_rows:
        raise DataQualityError(
            f"{message}, for example {[row.asDict() for row in sample_rows]}"
        )
