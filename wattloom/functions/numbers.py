"""SQL expressions that convert raw strings and non-finite floats to numbers or nulls."""

from __future__ import annotations

# ASCII numbers with optional surrounding spaces. A plain cast would also accept 12d, 3f and NaN.
_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"


def is_finite(value: str) -> str:
    """Check that a value is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return f"coalesce(abs({value}) < double('Infinity'), false)"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null so that aggregations and fills treat them as missing."""
    return f"if({is_finite(value)}, {value}, NULL)"


def parse_decimal(text: str) -> str:
    """Parse a decimal string as a double, returning null if it is invalid or non-finite."""
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"


def parse_integer(text: str) -> str:
    """Parse a string as a 64-bit integer, returning null if it is invalid."""
    return f"if({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS bigint), NULL)"


def sum_header_variants(*values: str) -> str:
    """Sum columns that hold the same measure under different headers, treating null and non-finite values as 0."""
    return (
        "("
        + " + ".join(f"coalesce({finite_or_null(value)}, 0D)" for value in values)
        + ")"
    )


def floor_div(value: str, width: int) -> str:
    """Compute exact integer floor division, including for negative values."""
    return f"((({value}) - pmod({value}, {width}L)) div {width}L)"
