"""Read and write wide tables as CSV files, one per market, sorted by time, with nulls as empty fields.

The first column is wall time with its UTC offset, which disambiguates the repeated hour when DST ends. A flat file
has one header row. A two-header file has a row of measures, a row of zones and a row that names the time column.
Each market is written to a single file, ``<folder>/<market_id>.csv``, regardless of size.
"""

from __future__ import annotations

import csv
import io
import shutil
from collections.abc import Iterable, Mapping
from functools import partial
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from wattloom.functions.csv import parse_header, quote_if_needed, split_fields, unquote
from wattloom.functions.numbers import finite_or_null, floor_div
from wattloom.functions.sql import aggregate, assign, literal, quoted
from wattloom.functions.times import (
    MICROSECOND,
    format_with_offset,
    parse_with_offset,
    to_micros,
)
from wattloom.operators.groups import Columns, Groups, in_order
from wattloom.operators.series import number_rows
from wattloom.session import set_arrow_byte_limit, pickle_module_by_value
from wattloom.settings import WEEK
from wattloom.sources.files import TaskFiles, expand_rows
from wattloom.sources.folders import Folder
from wattloom.sources.scratch import materialize, create_working_folder, working_tables

pickle_module_by_value(__name__)

TIME_HEADER = "Time Stamp"
_STARTS_WITH_DATE = r"""value RLIKE '^"?[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]'"""
_WEEK_EXPR = floor_div(to_micros("ts"), WEEK // MICROSECOND)


def _format_csv_rows(*rows: Iterable[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(rows)
    return buffer.getvalue().removesuffix("\n")


def _csv_field_sql(value: str) -> str:
    return f"coalesce(string({value}), '')"


def _write_weekly_part(lines: pa.Table, parts: TaskFiles) -> Columns:
    """Write the lines of one market and week, sorted by time, to the path in their ``part`` column."""
    part_path = lines["part"][0].as_py()
    sorted_lines = in_order(lines, "ts")["line"].combine_chunks()
    with parts.writing(part_path, f"{part_path}-draft-{uuid4().hex}") as file:
        file.write(
            pc.binary_join(
                pa.ListArray.from_arrays([0, len(sorted_lines)], sorted_lines), b""
            )[0].as_buffer()
        )
    return {"part": pa.array([part_path])}


def _concat_weekly_parts(
    market: dict, parts: TaskFiles, files: TaskFiles
) -> list[dict]:
    with files.writing(f"{market['market_id']}.csv", f"_draft-{uuid4().hex}") as file:
        file.write(f"{market['header']}\n".encode())
        for week in market["weeks"]:
            with parts.open(f"{market['market_id']}/{week}") as part:
                shutil.copyfileobj(part, file)
    return []


@working_tables()
def _write_files(lines: DataFrame, headers: DataFrame | str, folder: str) -> None:
    """Write one file per market, with either a shared header or per-market headers.

    Lines are formatted, packed, sorted and written in parallel by market and week. Each market's task then only
    concatenates the completed part files with a buffered copy.
    """
    spark = lines.sparkSession
    target = Folder(lines.sparkSession, folder)
    target.create()
    parts = TaskFiles(create_working_folder(spark, "csv-parts").uri)
    weekly_df = assign(
        assign(lines, week=_WEEK_EXPR),
        part="concat(market_id, '/', week)",
        line=r"binary(line || '\n')",
    )
    parts_df = Groups.of([weekly_df], ["market_id", "week"]).apply(
        partial(_write_weekly_part, parts=parts), [weekly_df.schema["part"]]
    )
    # Repartition explicitly, or Spark would size the copy tasks by the small list of parts rather than their bytes.
    parts_df = parts_df.repartition(spark.sparkContext.defaultParallelism, "market_id")
    markets_df = aggregate(
        parts_df, ["market_id"], weeks="sort_array(collect_list(week))"
    )
    if isinstance(headers, str):
        markets_df = assign(markets_df, header=literal(headers))
    else:
        markets_df = markets_df.join(headers, "market_id")
    concat_df = expand_rows(
        markets_df,
        partial(_concat_weekly_parts, parts=parts, files=TaskFiles(target.uri)),
        "market_id bigint",
    )
    concat_df.write.format("noop").mode("append").save()


def _write_table(
    df: DataFrame, folder: str, columns: Iterable[str], header: str, wall_time: str
) -> None:
    string_columns = {column for column, dtype in df.dtypes if dtype == "string"}
    cell_exprs = (
        _csv_field_sql(
            quote_if_needed(quoted(column))
            if column in string_columns
            else quoted(column)
        )
        for column in columns
    )
    fields_sql = ", ".join([format_with_offset("ts", wall_time), *cell_exprs])
    _write_files(
        df.selectExpr("market_id", "ts", f"concat_ws(',', {fields_sql}) AS line"),
        header,
        folder,
    )


def write_flat_csv(
    df: DataFrame, folder: str, headers: Mapping[str, str], wall_time: str
) -> None:
    """Write files with one header row. ``headers`` names each column; ``wall_time`` is a SQL expression on ``ts``."""
    _write_table(
        df,
        folder,
        headers,
        _format_csv_rows([TIME_HEADER, *headers.values()]),
        wall_time,
    )


def write_two_header_csv(
    df: DataFrame, folder: str, headers: Mapping[str, tuple[str, str]], wall_time: str
) -> None:
    """Like :func:`write_flat_csv`, but ``headers`` maps each column to a measure and a zone."""
    measures, zones = zip(*headers.values())
    header = _format_csv_rows(
        ["", *measures], ["Name", *zones], [TIME_HEADER, *[""] * len(headers)]
    )
    _write_table(df, folder, headers, header, wall_time)


def write_two_header_csv_by_name(
    long_df: DataFrame,
    folder: str,
    name: str,
    measures: Mapping[str, str],
    wall_time: str,
) -> None:
    """Pivot long-format rows into two-header files, with one column per measure and distinct name in each market.

    Names are never collected to the driver. The largest group is one CSV line, which must be built in full anyway.
    Its cells are sorted by column index, and each is prefixed with one comma per column since the previous cell.
    """
    set_arrow_byte_limit(long_df.sparkSession)
    names_df = materialize(
        aggregate(
            long_df, ["market_id"], _names=f"sort_array(collect_set({quoted(name)}))"
        ),
        "names",
    )
    explode_expr = f"posexplode(_names) AS (_column, {quoted(name)})"
    columns_df = names_df.selectExpr(
        "market_id", "size(_names) AS _width", explode_expr
    )
    values_sql = ", ".join(_csv_field_sql(quoted(measure)) for measure in measures)
    rows_df = aggregate(
        long_df.join(materialize(columns_df, "columns"), ["market_id", name]),
        ["market_id", "ts", "_width"],
        _cells=f"sort_array(collect_list(struct(_column, array({values_sql}) AS texts)))",
    )
    leading_commas = (
        "repeat(',', cell._column - coalesce(get(_cells, i - 1)._column, -1))"
    )
    trailing_commas = "repeat(',', _width - 1 - element_at(_cells, -1)._column)"
    measure_exprs = (
        f"transform(_cells, (cell, i) -> {leading_commas} || cell.texts[{m}]), {trailing_commas}"
        for m in range(len(measures))
    )
    fields_sql = ", ".join([format_with_offset("ts", wall_time), *measure_exprs])
    lines = rows_df.selectExpr(
        "market_id", "ts", f"concat_ws('', {fields_sql}) AS line"
    )

    measure_row = ", ".join(
        f"array_repeat({literal(_format_csv_rows([h]))}, size(_names))"
        for h in measures.values()
    )
    name_row = f"flatten(array_repeat(transform(_names, name -> {quote_if_needed('name')}), {len(measures)}))"
    time_row = f"{literal(TIME_HEADER)} || repeat(',', {len(measures)} * size(_names))"
    header = f"concat_ws('\\n', concat_ws(',', '', {measure_row}), concat_ws(',', 'Name', {name_row}), {time_row})"
    _write_files(lines, names_df.selectExpr("market_id", f"{header} AS header"), folder)


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines with their market ID. Sorting by ``block`` and ``arrival`` restores file order, even across splits."""
    return spark.read.text(folder, pathGlobFilter="*.csv").selectExpr(
        "bigint(substring_index(_metadata.file_name, '.csv', 1)) AS market_id",
        "value",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS arrival",
    )


def _parse_header_rows(lines: DataFrame) -> DataFrame:
    """Return each market's header ``rows``, parsed into arrays of names."""
    header_lines_df = lines.filter(f"block = 0 AND NOT {_STARTS_WITH_DATE}")
    rows_df = aggregate(
        header_lines_df,
        ["market_id"],
        rows="sort_array(collect_list(struct(arrival, value))).value",
    )
    return assign(rows_df, rows=f"transform(rows, line -> {parse_header('line')})")


def read_flat_csv(
    spark: SparkSession,
    folder: str,
    headers: Mapping[str, str],
    with_places: bool = False,
) -> DataFrame:
    """Read flat files as ``ts`` and double columns, resolving columns by name from each file's header row.

    Missing columns, empty cells and non-finite values become null, and extra columns are ignored. Non-numeric text
    fails the job. ``with_places`` adds each line's ``position`` among its file's data rows, and its
    unparsed ``time_text``.
    """
    lines = _read_lines(spark, folder)
    data_df = lines.filter(_STARTS_WITH_DATE)
    extra_columns = []
    if with_places:
        data_df = number_rows(data_df, ["market_id"], "block", ["arrival"])
        extra_columns = ["position", "time_text"]
    indices_sql = ", ".join(
        f"int(array_position(rows[0], {literal(header)})) - 1"
        for header in headers.values()
    )
    indices_df = materialize(
        _parse_header_rows(lines).selectExpr(
            "market_id", f"array({indices_sql}) AS numbers"
        ),
        "headers",
    )
    split_df = assign(
        data_df.join(indices_df, "market_id"), fields=split_fields("value")
    )
    raw_cells_expr = "transform(numbers, number -> get(fields, number))"
    parsed_cells_expr = (
        f"transform({raw_cells_expr}, cell -> double(nullif({unquote('cell')}, '')))"
    )
    cells_df = assign(split_df, cells=parsed_cells_expr, time_text=unquote("fields[0]"))
    value_exprs = (
        f"{finite_or_null(f'cells[{i}]')} AS {quoted(column)}"
        for i, column in enumerate(headers)
    )
    return cells_df.selectExpr(
        "market_id",
        f"{parse_with_offset('time_text')} AS ts",
        *extra_columns,
        *value_exprs,
    )


def read_two_header_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read two-header files as one row per cell: ``ts``, ``measure``, ``zone`` and ``value``.

    Columns are resolved from each file's own header rows, so they may differ between files.
    """
    lines = _read_lines(spark, folder)
    headers_df = _parse_header_rows(lines).selectExpr(
        "market_id", "get(rows, 0) AS measures", "get(rows, 1) AS zones"
    )
    data_df = lines.filter(_STARTS_WITH_DATE).selectExpr(
        "market_id", "split(value, ',', -1) AS fields"
    )
    cells_df = assign(
        data_df.join(materialize(headers_df, "headers"), "market_id"),
        ts=parse_with_offset("fields[0]"),
    )
    return (
        cells_df.selectExpr("*", "posexplode(fields) AS (place, field)")
        .filter("place > 0")
        .selectExpr(
            "market_id",
            "ts",
            "get(measures, place) AS measure",
            "get(zones, place) AS zone",
            "double(nullif(field, '')) AS value",
        )
    )
