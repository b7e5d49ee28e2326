"""Build features for every zone found in the feeds, in long format (a row per zone instead of a column per zone)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    DAY_AHEAD_PRICES,
    LOAD_FORECASTS,
    MARKET_KEYS,
    MARKET_FEEDS,
    MARKET_TIME_KEYS,
    REALTIME_FEEDS,
    SOURCE_ORDER,
    ZONE_KEYS,
    ZONE_TIME_KEYS,
    Feed,
)
from wattloom.functions.sql import aggregate, assign, select_columns
from wattloom.functions.times import floor_time, on_grid
from wattloom.operators.dedup import keep_last
from wattloom.operators.reshape import union_by_name, unpivot
from wattloom.plans.features import (
    Anchors,
    get_day_ahead_spans,
    fill_anchor_nulls,
    build_feed_tables,
)
from wattloom.plans.lines import (
    read_feed,
    timed_lines,
    select_line_values,
    build_wide_table,
)
from wattloom.settings import DEFAULTS, WEEK, Settings
from wattloom.sources.scratch import materialize, resolve_output_folder, working_tables
from wattloom.sources.store import StoredTable


def _get_zone_rows(lines: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Deduplicate a feed by market, zone and timestamp, and add the feed's prefix to its measure columns.

    Any non-empty zone name is accepted.
    """
    if feed == LOAD_FORECASTS:
        columns = {zone: zone.lower() for zone in settings.zones}
        rows = unpivot(
            build_wide_table(lines, feed, settings),
            MARKET_TIME_KEYS,
            columns,
            "zone",
            "load",
        )
    else:
        valid_lines = timed_lines(lines, feed, settings).filter(
            "ts IS NOT NULL AND zone != ''"
        )
        rows = keep_last(
            select_line_values(valid_lines, feed, settings),
            ZONE_TIME_KEYS,
            SOURCE_ORDER,
            time="ts",
        )
    return rows.selectExpr(
        *ZONE_TIME_KEYS,
        *(f"{measure} AS {feed.prefix}{measure}" for measure in feed.measures),
    )


def _pad_to_feed_times(rows: DataFrame, feed: Feed, settings: Settings) -> DataFrame:
    """Pad each zone with null rows at any required timestamps it is missing.

    These are the market's on-grid timestamps for a real-time feed, or its last timestamp for an hourly feed.
    """
    if feed in REALTIME_FEEDS:
        on_grid_rows = assign(
            rows.filter(on_grid("ts", settings.step)), week=floor_time("ts", WEEK)
        )
        timestamps = aggregate(
            on_grid_rows, [*MARKET_KEYS, "week"], times="sort_array(collect_set(ts))"
        )
    else:
        timestamps = aggregate(rows, MARKET_KEYS, times="array(max(ts))")
    zones = materialize(rows.select(*ZONE_KEYS).distinct(), "zones")
    padding = timestamps.join(zones, list(MARKET_KEYS)).selectExpr(
        *ZONE_KEYS, "explode(times) AS ts", "false AS given"
    )
    combined = union_by_name([assign(rows, given="true"), padding])
    return select_columns(
        keep_last(combined, ZONE_TIME_KEYS, ["given"], time="ts"), *rows.columns
    )


@working_tables()
def all_zone_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Align prices and loads for every zone in each market's feeds, and write them partitioned by market.

    Zones are discovered from the data and may differ between feeds: a feed's columns are null for zones it lacks.
    Values are filled and joined as in the feature table. Only load forecasts, which have a column per zone, use
    ``settings.zones``.
    """

    def load_deduplicated_feed(feed: Feed) -> DataFrame:
        return materialize(
            _get_zone_rows(read_feed(spark, data_dir, feed, settings), feed, settings),
            feed.table,
        )

    def build_feed_anchors(feed: Feed) -> DataFrame:
        rows = _pad_to_feed_times(rows_by_feed[feed], feed, settings)
        return materialize(
            fill_anchor_nulls(rows, feed, ZONE_KEYS, settings), feed.table
        )

    rows_by_feed = build_feed_tables(spark, MARKET_FEEDS, load_deduplicated_feed)
    zones = union_by_name(
        rows.select(*ZONE_KEYS)
        for feed, rows in rows_by_feed.items()
        if feed != LOAD_FORECASTS
    ).distinct()
    spans = materialize(
        zones.join(
            get_day_ahead_spans(rows_by_feed[DAY_AHEAD_PRICES], settings),
            list(MARKET_KEYS),
        ),
        "spans",
    )
    anchors = Anchors(
        build_feed_tables(spark, MARKET_FEEDS, build_feed_anchors), spans, settings
    )
    return StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/all_zone_features"
    ).replace(anchors.table(ZONE_KEYS), MARKET_KEYS)
