"""Incrementally maintain the gap-filled price grid without recomputing entire series.

A grid step is final (the ``firm`` column) if a zone has both prices at exactly that timestamp. Gap filling never
crosses a final step, so the grid between two final steps depends only on the lines between them. Each batch therefore
refills every affected range of days from the last final step before the range to the first one after it.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    DAY_AHEAD_PRICES,
    PRICE_FEEDS,
    REALTIME_PRICES,
    ZONE_KEYS,
    ZONE_TIME_KEYS,
    Feed,
)
from wattloom.functions.sql import aggregate, assign, select_columns
from wattloom.functions.times import on_grid
from wattloom.operators.changes import compute_changes
from wattloom.plans.prices import build_price_grid, get_zone_prices
from wattloom.session import run_concurrently
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import materialize, resolve_output_folder
from wattloom.sources.store import KeyedTable
from wattloom.streaming.journal import (
    SeriesDays,
    Journal,
    build_journal_stream,
    filter_by_feed,
    with_local_day,
)
from wattloom.streaming.replay import DEFAULT_NUM_BATCHES, replay
from wattloom.streaming.upkeep import TableMaintainer, append_idempotently

_ZONE_DAY_KEYS = (*ZONE_KEYS, "day")


def _find_days_to_refill(
    affected_days_df: DataFrame, calendar_df: DataFrame | None
) -> DataFrame:
    """Return each day to refill, with its range ID (``stretch``) and bounds (``firm_before``, ``firm_after``).

    ``calendar_df`` has one row per zone and day with data, where ``firm`` is a final step of that day, if any. A null
    bound means that the refill extends to that end of the series. The windows operate on only one row per day.
    """
    days_df = assign(
        affected_days_df, firm="cast(NULL AS timestamp_ntz)", is_touched="true"
    )
    if calendar_df is not None:
        # Unaffected days without a final step cannot bound a refill, so a null flag makes lag/lead skip them.
        unaffected_days_df = calendar_df.join(
            affected_days_df, list(_ZONE_DAY_KEYS), "left_anti"
        )
        days_df = days_df.unionByName(
            assign(unaffected_days_df, is_touched="if(firm IS NULL, NULL, false)")
        )
    day_window = "OVER (PARTITION BY market_id, zone ORDER BY day)"
    needs_refill_expr = f"is_touched OR lag(is_touched) IGNORE NULLS {day_window} OR lead(is_touched) IGNORE NULLS {day_window}"
    with_range_id_df = assign(
        assign(days_df, needed=f"nvl({needs_refill_expr}, false)"),
        stretch=f"count_if(NOT needed) {day_window}",
    )
    ranges_df = aggregate(
        with_range_id_df.filter("needed"),
        [*ZONE_KEYS, "stretch"],
        day="sequence(min(day), max(day))",
        firm_before="min_by(firm, day)",
        firm_after="max_by(firm, day)",
    )
    return assign(ranges_df, day="explode(day)")


def _filter_between_final_steps(
    rows: DataFrame, refill_bounds_df: DataFrame
) -> DataFrame:
    with_bounds_df = rows.join(refill_bounds_df.drop("stretch"), list(_ZONE_DAY_KEYS))
    return select_columns(
        with_bounds_df.filter(
            "ts BETWEEN nvl(firm_before, ts) AND nvl(firm_after, ts)"
        ),
        *rows.columns,
    )


def _with_last_final_step(
    days_df: DataFrame, day_ahead: DataFrame, realtime: DataFrame, settings: Settings
) -> DataFrame:
    final_steps_df = (
        day_ahead.join(realtime, [*ZONE_TIME_KEYS, "stretch"])
        .dropna()
        .filter(on_grid("ts", settings.step))
    )
    return days_df.join(
        aggregate(
            with_local_day(final_steps_df, settings), _ZONE_DAY_KEYS, firm="max(ts)"
        ),
        list(_ZONE_DAY_KEYS),
        "left",
    )


def maintain_price_grid(
    day_ahead: DataFrame,
    realtime: DataFrame,
    out_dir: str,
    settings: Settings = DEFAULTS,
) -> TableMaintainer:
    """Maintain day-ahead and real-time prices per zone and step, updating gap-filled values as missing data arrives."""
    spark = day_ahead.sparkSession
    table = KeyedTable(
        spark, f"{out_dir}/zone_price_grid", ZONE_TIME_KEYS, "day", along="ts"
    )
    calendar = KeyedTable(spark, f"{table.path}.calendar", _ZONE_DAY_KEYS)
    journal = Journal(table, ZONE_KEYS)

    def process_batch(batch_df: DataFrame, tag: str) -> DataFrame:
        affected_days_df = journal.record(batch_df, tag).rows
        calendar_df = (
            calendar.read(among=affected_days_df.select(*ZONE_KEYS))
            if calendar.exists()
            else None
        )
        refill_bounds_df = materialize(
            _find_days_to_refill(affected_days_df, calendar_df), "reach"
        )
        refill_days = SeriesDays.stored(
            select_columns(refill_bounds_df, *_ZONE_DAY_KEYS)
        )
        lines = refill_days.read(journal.lines)

        def materialize_prices(feed: Feed) -> DataFrame:
            price_df = get_zone_prices(filter_by_feed(lines, feed), feed, settings)
            with_range_id_df = with_local_day(price_df, settings).join(
                refill_bounds_df, list(_ZONE_DAY_KEYS)
            )
            return materialize(
                select_columns(with_range_id_df, *price_df.columns, "stretch"),
                feed.table,
            )

        price_dfs = run_concurrently(
            spark, *(partial(materialize_prices, feed) for feed in PRICE_FEEDS)
        )
        grid_df, _ = run_concurrently(
            spark,
            lambda: build_price_grid(
                *price_dfs, settings, [*ZONE_KEYS, "stretch"]
            ).drop("stretch"),
            lambda: append_idempotently(
                calendar,
                tag,
                lambda: _with_last_final_step(affected_days_df, *price_dfs, settings),
            ),
        )
        grid_df = _filter_between_final_steps(
            with_local_day(grid_df, settings), refill_bounds_df
        )
        if not table.exists():
            return grid_df
        return compute_changes(
            grid_df,
            _filter_between_final_steps(refill_days.read(table), refill_bounds_df),
            ZONE_TIME_KEYS,
            ["day"],
            time="ts",
        )

    stream = build_journal_stream(
        {DAY_AHEAD_PRICES: day_ahead, REALTIME_PRICES: realtime}, settings
    )
    return TableMaintainer(stream, table, process_batch, settings)


def stream_zone_price_grid(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Keep the gap-filled price grid up to date as both price feeds stream in."""
    out_dir = resolve_output_folder(spark, out_dir)
    streams = (
        replay(spark, data_dir, feed.table, out_dir, batches) for feed in PRICE_FEEDS
    )
    return maintain_price_grid(*streams, out_dir, settings).catch_up().drop("day")
