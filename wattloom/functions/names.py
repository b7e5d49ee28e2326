"""Helpers for zone names, feature names and month keys."""

from __future__ import annotations

from wattloom.functions.sql import literal

# Lowercase CSV header substrings to strip from feature names.
_HEADER_NOISE = ("($/mwhr)", "hourly")


def normalize_zone(name: str) -> str:
    """Remove spaces and periods from a zone or plant name, preserving case."""
    return f"replace(replace({name}, ' ', ''), '.', '')"


def feature_name(prefix: str, header: str, zone: str) -> str:
    """Build the feature column name for a measure and zone from Python strings.

    The unit is stripped but its leading space is not, hence the double underscore in ``realtime_lbmp__cty``.
    """
    name = f"{prefix}{header}_{zone}".replace(" ", "_").lower()
    for substring in _HEADER_NOISE:
        name = name.replace(substring, "")
    return name


def feature_name_sql(prefix: str, header: str, zone: str) -> str:
    """Build :func:`feature_name` in SQL. ``header`` and ``zone`` are expressions; ``prefix`` is a plain string."""
    name = f"lower(replace(concat({literal(prefix)}, {header}, '_', {zone}), ' ', '_'))"
    for substring in _HEADER_NOISE:
        name = f"replace({name}, {literal(substring)}, '')"
    return name


def month_key(year: str, month: str) -> str:
    """Format a month as YYYYMM01, as used in archive names and monthly directories."""
    return f"format_string('%04d%02d01', {year}, {month})"
