"""Parse each feed CSV file by its own header to handle schema drift: renamed, reordered, added or missing columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from wattloom.feeds import (
    TRUNCATED_CONGESTION_HEADER,
    LOAD_FORECASTS,
    LOAD_HEADER,
    PRICE_HEADERS,
    REALTIME_LOADS,
    WEATHER,
    WEATHER_HEADERS,
    WEATHER_TIME_HEADER,
    Feed,
)
from wattloom.functions.csv import parse_header, split_fields, unquote
from wattloom.functions.names import normalize_zone
from wattloom.functions.numbers import parse_decimal, parse_integer
from wattloom.functions.sql import assign, literal, select_columns, quoted
from wattloom.functions.times import parse_wall_time
from wattloom.settings import Settings

_CONTENT_TEXT_EXPR = "make_valid_utf8(string(content))"


def _identity(text: str) -> str:
    return text


class Field(NamedTuple):
    """An output column, its source header, and a function that builds the SQL to parse its text."""

    column: str
    header: str
    parse: Callable[[str], str] = _identity


@dataclass(frozen=True)
class Layout:
    """The fields to read from a file. Without ``time_header``, the first column is the timestamp, whatever its name."""

    fields: Sequence[Field]
    time_header: str | None = None
    normalize_header: Callable[[str], str] = _identity

    @property
    def columns(self) -> list[str]:
        return ["time_stamp", *(field.column for field in self.fields)]


def get_feed_layout(feed: Feed, settings: Settings) -> Layout:
    """Return the column layout of a feed's files. Both price feeds share the same layout."""
    if feed == WEATHER:
        return Layout(
            [Field(*item, parse_decimal) for item in WEATHER_HEADERS.items()],
            WEATHER_TIME_HEADER,
        )
    if feed == LOAD_FORECASTS:
        forecast_fields = [
            Field(column, column, parse_decimal) for column in feed.columns(settings)
        ]
        return Layout(
            forecast_fields,
            normalize_header=lambda header: f"lower({normalize_zone(header)})",
        )
    zone_fields = [Field("name", "Name"), Field("ptid", "PTID", parse_integer)]
    if feed == REALTIME_LOADS:
        return Layout(
            [
                Field("time_zone", "Time Zone"),
                *zone_fields,
                Field("load_mw", LOAD_HEADER, parse_decimal),
            ]
        )
    headers = {**PRICE_HEADERS, "congestion_cut": TRUNCATED_CONGESTION_HEADER}
    return Layout(
        [*zone_fields, *(Field(*item, parse_decimal) for item in headers.items())]
    )


def with_header(files: DataFrame) -> DataFrame:
    """Add a ``header`` column with the names parsed from the first line of each file's ``content``."""
    first_line = (
        rf"regexp_replace(substring_index({_CONTENT_TEXT_EXPR}, '\n', 1), r'\r\z', '')"
    )
    return assign(assign(files, header=first_line), header=parse_header("header"))


def parse_files(files: DataFrame, layout: Layout) -> DataFrame:
    """Return one row per non-empty data line, with the file's lineage columns, ``line_no`` and typed fields.

    Missing and empty fields are null. Lines with the wrong field count or an invalid timestamp get a rejection
    ``reason``, and only those retain their raw ``line`` text. A large file may arrive as several chunks, each with
    the header and a ``skipped_lines`` count of the data lines that precede the chunk.
    """
    lineage_columns = [
        column for column in files.columns if column not in ("skipped_lines", "content")
    ]
    column_offset = 0 if layout.time_header else 1
    names_expr = f"transform(slice(header, {column_offset + 1}, size(header)), name -> {layout.normalize_header('name')})"

    def build_index_expr(header: str) -> str:
        return f"int(nullif(array_position(_names, {literal(header)}), 0)) + {column_offset - 1}"

    headers = [layout.time_header, *(field.header for field in layout.fields)]
    index_exprs = {
        f"_place_{i}": build_index_expr(header) if header else "0"
        for i, header in enumerate(headers)
    }
    indexed_df = assign(
        assign(with_header(files), _names=names_expr),
        _width="size(header)",
        **index_exprs,
    )
    explode_expr = (
        rf"posexplode(split({_CONTENT_TEXT_EXPR}, r'\r?\n', -1)) AS (_index, line)"
    )
    lines_df = indexed_df.selectExpr(
        *map(quoted, lineage_columns),
        "skipped_lines",
        "_width",
        *index_exprs,
        explode_expr,
    )
    lines_df = lines_df.filter("_index > 0 AND line != ''")

    split_df = assign(
        lines_df, line_no="skipped_lines + _index + 1", _fields=split_fields("line")
    )
    raw_df = assign(
        split_df,
        **{
            column: f"get(_fields, {index})"
            for column, index in zip(layout.columns, index_exprs)
        },
    )
    unquoted_df = assign(
        raw_df,
        **{
            column: f"nullif({unquote(quoted(column))}, '')"
            for column in layout.columns
        },
    )
    parse_exprs = {
        field.column: field.parse(quoted(field.column)) for field in layout.fields
    }
    typed_df = assign(
        unquoted_df, time_stamp=parse_wall_time("time_stamp"), **parse_exprs
    )
    validated_df = assign(
        typed_df,
        reason="CASE WHEN size(_fields) != _width THEN 'field_count' WHEN time_stamp IS NULL THEN 'bad_time' END",
    )
    return select_columns(
        assign(validated_df, line="if(reason IS NULL, NULL, line)"),
        *lineage_columns,
        "line_no",
        *layout.columns,
        "reason",
        "line",
    )
