"""Consolidate each market feed's daily files into one stored table and quarantine rejected lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.errors import raise_on_invalid_rows
from wattloom.feeds import (
    DAY_AHEAD_PRICES,
    LOAD_FORECASTS,
    MARKET_TIME_KEYS,
    PRICE_HEADERS,
    REALTIME_FEEDS,
    REALTIME_LOADS,
    REALTIME_PRICES,
    SOURCE_ORDER,
    ZONE_TIME_KEYS,
    Feed,
)
from wattloom.functions.names import normalize_zone
from wattloom.functions.sql import assign, literal, select_columns
from wattloom.operators.clock import localize
from wattloom.operators.dedup import deduplicate
from wattloom.operators.reshape import pivot_wide, union_by_name
from wattloom.plans.archives import (
    PLANTS,
    archive_feed_predicate,
    ingest_price_archives,
)
from wattloom.plans.audits import audit_congestion_headers
from wattloom.plans.exchange import export_feed_csv
from wattloom.plans.lines import (
    get_dedup_keys,
    line_value_exprs,
    get_discarded_lines,
    market_clock,
    read_feed,
    timed_lines,
    select_line_values,
)
from wattloom.session import run_concurrently
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.archives import MEMBER_KEYS
from wattloom.sources.csv_export import write_two_header_csv_by_name
from wattloom.sources.scratch import materialize, resolve_output_folder, working_tables
from wattloom.sources.store import StoredTable, VersionedFolder
from wattloom.sources.tables import read_table

_LINE_ID_COLUMNS = ("market_id", *SOURCE_ORDER)


class _ResolvedFeed:
    """A feed's lines with UTC timestamps and its deduplicated rows, each materialized once for downstream reuse."""

    def __init__(self, lines: DataFrame, feed: Feed, settings: Settings):
        self._feed, self._settings = feed, settings
        self.lines = materialize(
            timed_lines(lines, feed, settings).drop("ptid", "time_zone", "status"),
            feed.table,
        )
        valid_lines = select_line_values(
            self.lines.filter("reason IS NULL"), feed, settings
        )
        self._winners = materialize(
            deduplicate(valid_lines, get_dedup_keys(feed), SOURCE_ORDER, time="ts"),
            "winners",
        )

    def wide(self) -> DataFrame:
        table = self._winners
        if self._feed != LOAD_FORECASTS:
            table = pivot_wide(
                table,
                MARKET_TIME_KEYS,
                "zone",
                self._settings.zones,
                list(self._feed.measures),
                time="ts",
            )
        return select_columns(
            table, *MARKET_TIME_KEYS, *self._feed.columns(self._settings)
        )

    def left_out(self) -> DataFrame:
        """Return discarded lines with a ``reason``. Superseded load forecasts are expected, so they are omitted."""
        if self._feed == LOAD_FORECASTS:
            return select_columns(
                self.lines.filter("reason IS NOT NULL"),
                *_LINE_ID_COLUMNS,
                "time_stamp",
                "reason",
            )
        discarded = get_discarded_lines(self.lines, self._winners, ZONE_TIME_KEYS)
        return select_columns(
            discarded,
            *_LINE_ID_COLUMNS,
            "name",
            "time_stamp",
            "reason",
            "winner_file_path",
            "winner_line_no",
        )


def write_consolidated(
    lines: DataFrame,
    feed: Feed,
    out_dir: str,
    settings: Settings,
    *,
    strict: bool = False,
    tag: str = "",
) -> DataFrame:
    """Write a feed's wide table, quarantine table and reports, and return the wide table.

    In strict mode, anything that would be quarantined or reported fails the job before it writes.
    """
    spark = lines.sparkSession
    resolved = _ResolvedFeed(lines, feed, settings)
    audit_builders = {f"quarantine/{feed.table}": resolved.left_out}
    if feed == DAY_AHEAD_PRICES:
        audit_builders["reports/congestion_totals"] = lambda: audit_congestion_headers(
            resolved.lines
        ).filter("NOT totals_ok")

    def write_audit_table(path: str) -> None:
        StoredTable(spark, f"{out_dir}/{path}").replace(audit_builders[path]())

    if strict:
        for path, build_audit in audit_builders.items():
            raise_on_invalid_rows(build_audit(), f"strict mode found rows for {path}")
    return StoredTable(spark, f"{out_dir}/{feed.stage}").replace(
        resolved.wide(),
        tag=tag,
        along_with=[partial(write_audit_table, path) for path in audit_builders],
    )


@working_tables()
def _consolidate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feed: Feed,
    strict: bool,
    settings: Settings,
) -> DataFrame:
    out_dir = resolve_output_folder(spark, out_dir)
    table = write_consolidated(
        read_feed(spark, data_dir, feed, settings),
        feed,
        out_dir,
        settings,
        strict=strict,
    )
    export_feed_csv(table, feed, out_dir, settings)
    return table


def consolidate_day_ahead_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Consolidate daily day-ahead price files into one wide hourly table, merging the congestion header variants."""
    return _consolidate(spark, data_dir, out_dir, DAY_AHEAD_PRICES, strict, settings)


def consolidate_realtime_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Consolidate daily real-time price files into one wide time series table, with corrections applied."""
    return _consolidate(spark, data_dir, out_dir, REALTIME_PRICES, strict, settings)


def consolidate_load_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Deduplicate overlapping six-day load forecast files, keeping the latest forecast for each hour."""
    return _consolidate(spark, data_dir, out_dir, LOAD_FORECASTS, strict, settings)


def consolidate_realtime_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    strict: bool = False,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Consolidate daily real-time load files into one wide time series table, with corrections applied."""
    return _consolidate(spark, data_dir, out_dir, REALTIME_LOADS, strict, settings)


@working_tables()
def rejected_feed_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write all discarded price and load lines to a quarantine table partitioned by feed and reason."""

    def get_rejected_lines(feed: Feed) -> DataFrame:
        lines = _ResolvedFeed(
            read_feed(spark, data_dir, feed, settings), feed, settings
        ).left_out()
        return lines.selectExpr(f"{literal(feed.table)} AS feed", "*")

    rejected_dfs = run_concurrently(
        spark,
        *(
            partial(get_rejected_lines, feed)
            for feed in (DAY_AHEAD_PRICES, *REALTIME_FEEDS)
        ),
    )
    quarantine = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/quarantine/feed_lines"
    )
    return quarantine.replace(union_by_name(rejected_dfs), ["feed", "reason"])


@working_tables()
def consolidate_plant_prices(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Consolidate plant-level day-ahead prices, discovering plant names from the data.

    The table is stored in long format. Each market's CSV is wide, with columns for its own plants.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    downloads = read_table(spark, data_dir, "feed_archives")
    lines = ingest_price_archives(
        downloads,
        archive_feed_predicate([DAY_AHEAD_PRICES], settings, PLANTS),
        out_dir,
        "plant",
        settings,
    )
    localized = assign(
        localize(
            assign(lines, plant=normalize_zone("name")),
            [*MEMBER_KEYS, "plant"],
            ["line_no"],
            market_clock(settings),
        ),
        reason="CASE WHEN ts IS NULL THEN status WHEN plant != '' THEN NULL ELSE 'no_plant' END",
    )
    keys = ["market_id", "plant", "ts"]
    order = ["archive_path", "member", "line_no"]
    value_exprs = line_value_exprs(DAY_AHEAD_PRICES, settings)
    valid_lines = select_columns(
        assign(localized.filter("reason IS NULL"), **value_exprs),
        *keys,
        *order,
        *value_exprs,
    )
    latest_lines = materialize(deduplicate(valid_lines, keys, order), "winners")
    quarantine = StoredTable(spark, f"{out_dir}/quarantine/plant_prices")
    table = StoredTable(spark, f"{out_dir}/consolidate_plant_prices").replace(
        latest_lines.drop(*order, "copies"),
        along_with=[
            lambda: quarantine.replace(
                get_discarded_lines(localized, latest_lines, keys, order)
            )
        ],
    )
    with VersionedFolder(
        spark, f"{out_dir}/csv/consolidate_plant_prices"
    ).writing() as commit:
        write_two_header_csv_by_name(
            table,
            commit.path,
            "plant",
            PRICE_HEADERS,
            market_clock(settings).to_local("ts"),
        )
    return table
