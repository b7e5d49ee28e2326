"""Incrementally upsert new deliveries into stored tables, writing only changed rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    LOAD_FORECASTS,
    MARKET_TIME_KEYS,
    REALTIME_PRICES,
    SOURCE_ORDER,
    ZONE_TIME_KEYS,
)
from wattloom.functions.sql import aggregate, assign, listed, literal
from wattloom.plans.lines import read_feed, winning_lines
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import materialize, resolve_output_folder, working_tables
from wattloom.sources.store import KeyedTable, day_range_predicate

IS_CORRECTION = "endswith(file_path, '_v2.csv')"

_INCOMING_ORDER_EXPR = f"struct({listed(SOURCE_ORDER)})"
_STORED_ORDER_EXPR = (
    f"struct({', '.join(f'stored.{column}' for column in SOURCE_ORDER)})"
)


def _join_stored_rows(winners: DataFrame, table: KeyedTable) -> DataFrame:
    """Left join deduplicated incoming lines to the table, adding the matching row as a nullable ``stored`` struct."""
    winners = materialize(winners, "delivery")
    stored = winners.filter("false")
    if table.exists():
        date_predicate = day_range_predicate(
            winners.selectExpr("date(ts) AS day"), "ts", "timestamp_ntz"
        )
        stored = table.read(date_predicate, among=winners.select(*table.keys))
    stored_structs = stored.selectExpr(*table.keys, "struct(*) AS stored")
    return materialize(winners.join(stored_structs, table.keys, "left"), "merge")


def _filter_newer_lines(joined: DataFrame) -> DataFrame:
    return joined.filter(
        f"stored IS NULL OR {_INCOMING_ORDER_EXPR} > {_STORED_ORDER_EXPR}"
    )


@working_tables()
def _upsert_forecasts(
    winners: DataFrame, delivery: str, table: KeyedTable, report: KeyedTable
) -> None:
    changes = _filter_newer_lines(_join_stored_rows(winners, table))
    counts = aggregate(
        changes, [], inserted="count_if(stored IS NULL)", replaced="count(stored)"
    )
    # Write the report first, keyed by merge version: if the job fails between the writes, a retry overwrites this row.
    report.append(
        counts.selectExpr(
            f"{table.next_version()}L AS merge", f"{literal(delivery)} AS delivery", "*"
        )
    )
    table.append(changes.drop("stored"))


def merge_forecast_deliveries(
    spark: SparkSession,
    deliveries: Iterable[tuple[str, DataFrame]],
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Upsert named batches of complete forecast files into the latest forecast table, and return that table.

    A line replaces a stored one only if it is later in source order, so late or replayed batches are safe. Each
    merge records its inserted and replaced row counts in ``reports/forecast_merges``.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    table = KeyedTable(spark, f"{out_dir}/latest_load_forecast", MARKET_TIME_KEYS)
    report = KeyedTable(spark, f"{out_dir}/reports/forecast_merges", ["merge"])
    for name, lines in deliveries:
        _upsert_forecasts(
            winning_lines(lines, LOAD_FORECASTS, settings), name, table, report
        )
    return table.read()


def apply_corrections(
    corrections: DataFrame, table: KeyedTable, settings: Settings
) -> DataFrame:
    """Atomically upsert correction lines into stored real-time prices, and return the action taken for each.

    ``action`` is insert, stale (the stored line is newer and is retained), same or update.
    """
    measures = list(REALTIME_PRICES.measures)
    joined = _join_stored_rows(
        winning_lines(corrections, REALTIME_PRICES, settings), table
    )
    table.append(_filter_newer_lines(joined).drop("stored"))
    action_expr = f"""CASE WHEN stored IS NULL THEN 'insert' WHEN {_STORED_ORDER_EXPR} > {_INCOMING_ORDER_EXPR} THEN 'stale'
        WHEN {" AND ".join(f"{m} <=> stored.{m}" for m in measures)} THEN 'same' ELSE 'update' END"""
    merged_exprs = (f"if(action = 'stale', stored.{m}, {m}) AS {m}" for m in measures)
    return assign(joined, action=action_expr).selectExpr(
        *ZONE_TIME_KEYS, "action", "stored.lbmp AS old_lbmp", *merged_exprs
    )


def merge_price_corrections(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Store real-time prices from the original files, apply the correction files, and return the merge actions."""
    lines = read_feed(spark, data_dir, REALTIME_PRICES, settings)
    table = KeyedTable(
        spark,
        f"{resolve_output_folder(spark, out_dir)}/corrected_realtime_prices",
        ZONE_TIME_KEYS,
    )
    table.replace(
        winning_lines(lines.filter(f"NOT {IS_CORRECTION}"), REALTIME_PRICES, settings)
    )
    return apply_corrections(lines.filter(IS_CORRECTION), table, settings)
