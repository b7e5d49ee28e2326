"""Compare real-time and day-ahead prices by zone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    DAY_AHEAD_PRICES,
    MARKET_KEYS,
    REALTIME_PRICES,
    SOURCE_ORDER,
    ZONE_KEYS,
    ZONE_TIME_KEYS,
    Feed,
)
from wattloom.functions.sql import aggregate, assign, literal, select_columns
from wattloom.functions.times import floor_time, from_micros, on_grid
from wattloom.operators.asof import join_as_of
from wattloom.operators.dedup import keep_last
from wattloom.operators.fill import fill, linear, resample
from wattloom.operators.grid import Track, sample_on_grid
from wattloom.operators.series import AFTER, find_neighbours, time_axis
from wattloom.plans.lines import (
    get_valid_lines,
    read_feed,
    build_wide_table,
    winning_lines,
)
from wattloom.session import run_concurrently
from wattloom.settings import DAY, DEFAULTS, HOUR, WEEK, Settings
from wattloom.sources.scratch import materialize

_PRICE_NAMES = {DAY_AHEAD_PRICES: "day_ahead", REALTIME_PRICES: "realtime"}


def get_zone_prices(lines: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Return a feed's latest price per market, zone and timestamp, as a ``day_ahead`` or ``realtime`` column."""
    valid_lines = select_columns(
        get_valid_lines(lines, feed, settings), *ZONE_TIME_KEYS, *SOURCE_ORDER, "lbmp"
    )
    deduplicated = keep_last(valid_lines, ZONE_TIME_KEYS, SOURCE_ORDER, time="ts")
    return deduplicated.selectExpr(*ZONE_TIME_KEYS, f"lbmp AS {_PRICE_NAMES[feed]}")


def _read_prices(
    spark: SparkSession, data_dir: str, settings: Settings
) -> list[DataFrame]:
    return [
        get_zone_prices(read_feed(spark, data_dir, feed, settings), feed, settings)
        for feed in _PRICE_NAMES
    ]


def build_price_grid(
    day_ahead: DataFrame,
    realtime: DataFrame,
    settings: Settings,
    keys: Sequence[str] = ZONE_KEYS,
) -> DataFrame:
    """Return both prices at every grid step within each zone's day-ahead time span.

    Day-ahead prices are forward-filled. Null real-time prices are first interpolated over all ticks; then grid
    steps without a tick are filled from the on-grid ticks within the span.
    """
    step = settings.step
    is_on_grid = on_grid("ts", settings.step)
    weekly_axis = time_axis(chunk=WEEK)

    def materialize_day_ahead_and_spans() -> tuple[DataFrame, DataFrame]:
        hourly_prices = materialize(day_ahead, "day-ahead")
        spans = aggregate(
            hourly_prices,
            keys,
            span_start=floor_time("min(ts)", step),
            span_end=floor_time("max(ts)", step),
        )
        return hourly_prices, materialize(spans, "spans")

    (hourly_prices, spans), ticks = run_concurrently(
        day_ahead.sparkSession,
        materialize_day_ahead_and_spans,
        lambda: materialize(
            fill(realtime, keys, ["realtime"], linear, weekly_axis)
            .filter(is_on_grid)
            .dropna(),
            "ticks",
        ),
    )
    ticks_in_span = select_columns(
        ticks.join(spans, list(keys)).filter("ts BETWEEN span_start AND span_end"),
        *ticks.columns,
    )
    tracks = [
        Track(hourly_prices.dropna().filter(is_on_grid), "forward", trailing=True),
        Track(ticks_in_span, "linear", leading=True, trailing=True),
    ]
    return sample_on_grid(spans, tracks, keys, step).drop("span_start", "span_end")


def zone_price_grid(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the day-ahead price and the gap-filled real-time price for each zone and grid step."""
    return build_price_grid(*_read_prices(spark, data_dir, settings), settings)


def realtime_price_spread(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """As-of join every real-time tick, on or off the grid, to the day-ahead price and compute the spread."""
    day_ahead, realtime = _read_prices(spark, data_dir, settings)
    return assign(
        join_as_of(realtime, day_ahead, ZONE_KEYS, "day_ahead"),
        spread="realtime - day_ahead",
    )


def price_spike_episodes(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 50.0,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return each zone's runs of consecutive real-time price spikes, with their share of the zone's squared error.

    A tick is a spike if its spread over the day-ahead price exceeds the threshold. Spikes are grouped by
    ``ended_ts``, the timestamp of the next non-spike tick, so time gaps and null spreads do not end an episode.
    """
    ticks = realtime_price_spread(spark, data_dir, settings=settings).dropna(
        subset="spread"
    )
    non_spike_expr = f"if(spread > {literal(threshold)}, NULL, 0D) AS calm"
    ticks = materialize(
        ticks.selectExpr(*ZONE_TIME_KEYS, "realtime", "spread", non_spike_expr),
        "spreads",
    )
    neighbours = find_neighbours(ticks, ZONE_KEYS, ["calm"], sides=[AFTER])
    episodes = aggregate(
        assign(
            neighbours.rows.filter("calm IS NULL"),
            ended_ts=from_micros(neighbours.after["calm"].at),
        ),
        [*ZONE_KEYS, "ended_ts"],
        first_ts="min(ts)",
        last_ts="max(ts)",
        ticks="count(*)",
        peak="min(struct(-spread, ts AS peak_ts, realtime AS peak_price, spread AS peak_spread))",
        mean_spread="avg(spread)",
        error="sum(spread * spread)",
    )
    zone_errors = materialize(
        aggregate(ticks, ZONE_KEYS, all_error="sum(spread * spread)"), "errors"
    )
    peak_fields = (f"peak.peak_{field}" for field in ("ts", "price", "spread"))
    return episodes.join(zone_errors, list(ZONE_KEYS)).selectExpr(
        *ZONE_KEYS,
        "first_ts",
        "last_ts",
        "ended_ts",
        "ticks",
        *peak_fields,
        "mean_spread",
        "error / all_error AS error_share",
    )


def hourly_realtime_prices(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample real-time prices to UTC hours, the grain of the day-ahead market. Ticks are weighted equally."""
    ticks = winning_lines(
        read_feed(spark, data_dir, REALTIME_PRICES, settings), REALTIME_PRICES, settings
    )
    return aggregate(
        assign(ticks, hour_start=floor_time("ts", HOUR)),
        [*ZONE_KEYS, "hour_start"],
        ticks="count(*)",
        priced="count(lbmp)",
        mean_lbmp="avg(lbmp)",
        min_lbmp="min(lbmp)",
        max_lbmp="max(lbmp)",
        mean_losses="avg(losses)",
        mean_congestion="avg(congestion)",
    )


def realtime_prices_on_grid(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample real-time prices to a complete grid without filling gaps, for tools that need observed values only."""
    wide_df = build_wide_table(
        read_feed(spark, data_dir, REALTIME_PRICES, settings), REALTIME_PRICES, settings
    )
    return resample(
        wide_df,
        MARKET_KEYS,
        list(REALTIME_PRICES.columns(settings)),
        settings.step,
        chunk=DAY,
    )
