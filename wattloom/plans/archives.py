"""Ingest landed ZIP downloads: report missing archives, extract files and parse them into typed rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    DAY_AHEAD_PRICES,
    LOAD_FORECASTS,
    MARKET_FEEDS,
    PRICE_FEEDS,
    REALTIME_LOADS,
    WEATHER,
    Feed,
)
from wattloom.functions.names import month_key
from wattloom.functions.sql import aggregate, assign, literal, is_in, select_columns
from wattloom.session import repartition_for_explode, run_concurrently, spread
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.archives import (
    MEMBER_KEYS,
    validate_downloads,
    extract_members,
    extract_chunks,
    load_file_chunks,
    get_latest_valid_downloads,
    write_members,
)
from wattloom.sources.feed_files import get_feed_layout, parse_files, with_header
from wattloom.sources.scratch import materialize, resolve_output_folder
from wattloom.sources.store import StoredTable
from wattloom.sources.tables import read_table

UNPACK_STAGE = "unpack_archives"
ARCHIVE_FEEDS = tuple(feed.archive for feed in MARKET_FEEDS)
ZONAL, PLANTS = "_zone", "_gen"
WEATHER_ARCHIVE = "weather/stations.zip"

_FEED_EXPR = "substring_index(archive_path, '/', 1)"
_STATION_EXPR = r"regexp_extract(member, r'^stations/Zone([A-Z])[.]csv\z', 1)"


def list_expected_archives(
    markets: DataFrame,
    feeds: Sequence[str],
    years: Iterable[int],
    months: Iterable[int],
    zonal: bool = True,
) -> DataFrame:
    """Return the expected ``month_key`` and ``archive_path`` for each market, feed and month."""
    unknown_feeds = sorted(set(feeds) - set(ARCHIVE_FEEDS))
    if unknown_feeds:
        raise ValueError(f"unknown feeds {unknown_feeds}; choose from {ARCHIVE_FEEDS}")
    years = sorted(set(years))
    months = sorted(set(months))
    if not (feeds and years and months) or not set(months) <= set(range(1, 13)):
        raise ValueError("give at least one feed, one year and one month from 1 to 12")
    combinations = repartition_for_explode(
        markets.select("market_id").distinct(), "market_id"
    )
    for name, values in (
        ("feed", dict.fromkeys(feeds)),
        ("year", years),
        ("month", months),
    ):
        combinations = assign(
            combinations, **{name: f"explode(array({', '.join(map(literal, values))}))"}
        )
    suffix_expr = f"if({is_in('feed', (f.archive for f in PRICE_FEEDS))}, {literal(ZONAL if zonal else PLANTS)}, '')"
    with_month_key = assign(combinations, month_key=month_key("year", "month")).drop(
        "year", "month"
    )
    return assign(
        with_month_key,
        archive_path=f"concat(feed, '/', month_key, feed, {suffix_expr}, '_csv.zip')",
    )


def archive_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    years: Iterable[int] | None = None,
    months: Iterable[int] = range(1, 13),
    feeds: Sequence[str] = ARCHIVE_FEEDS,
    zonal: bool = True,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the expected monthly archives for each market and flag those not yet downloaded.

    ``months`` applies within each year. ``zonal=False`` selects plant-level prices.
    """
    downloads = read_table(spark, data_dir, "feed_archives")
    expected = list_expected_archives(
        downloads, feeds, settings.years if years is None else years, months, zonal
    )
    landed = aggregate(
        downloads,
        ["market_id", "archive_path"],
        downloads="count(*)",
        last_landed_at="max(landed_at)",
    )
    return expected.join(landed, ["market_id", "archive_path"], "left").selectExpr(
        *expected.columns,
        "coalesce(downloads, 0) AS downloads",
        "last_landed_at",
        "downloads IS NULL AS missing",
    )


def archive_feed_predicate(
    feeds: Iterable[Feed], settings: Settings, price_suffix: str = ""
) -> str:
    """Return a SQL predicate matching ``archive_path`` to the given feeds and the configured years.

    ``price_suffix`` optionally restricts price feeds to ``ZONAL`` or ``PLANTS``.
    """
    predicates = []
    for feed in feeds:
        year_predicate = " OR ".join(
            f"startswith(archive_path, '{feed.archive}/{year}')"
            for year in settings.years
        )
        if feed == WEATHER:
            predicates.append(f"archive_path = {literal(WEATHER_ARCHIVE)}")
        elif feed in PRICE_FEEDS and price_suffix:
            predicates.append(
                f"(({year_predicate}) AND endswith(archive_path, '{price_suffix}_csv.zip'))"
            )
        else:
            predicates.append(year_predicate)
    return " OR ".join(predicates)


def select_latest_downloads(
    downloads: DataFrame, quarantine_path: str | None = None
) -> DataFrame:
    """Return the latest valid download per market and path, writing unreadable ones to ``quarantine_path`` if set."""
    downloads = spread(downloads, "archive_id")
    validated = materialize(validate_downloads(downloads), "downloads")
    if quarantine_path:
        StoredTable(downloads.sparkSession, quarantine_path).replace(
            validated.filter("fault IS NOT NULL")
        )
    latest_ids = materialize(
        get_latest_valid_downloads(validated).select("archive_id"), "chosen"
    )
    return downloads.join(latest_ids, "archive_id", "left_semi")


def unpack_and_catalog(
    downloads: DataFrame, out_dir: str, table_name: str = UNPACK_STAGE, tag: str = ""
) -> DataFrame:
    """Unpack the latest valid downloads under ``<out_dir>/files``, then write and return the file catalog."""
    latest_downloads = select_latest_downloads(
        downloads, f"{out_dir}/quarantine/{table_name}"
    )
    catalog = write_members(latest_downloads, f"{out_dir}/files")
    return StoredTable(downloads.sparkSession, f"{out_dir}/{table_name}").replace(
        catalog, tag=tag
    )


def unpack_archives(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpack landed archives into month folders. Tolerates corrupt and duplicate downloads and is safe to restart."""
    return unpack_and_catalog(
        read_table(spark, data_dir, "feed_archives"),
        resolve_output_folder(spark, out_dir),
    ).drop("location")


def _is_data_file(feed: Feed) -> str:
    return f"{_STATION_EXPR} != ''" if feed == WEATHER else "endswith(member, '.csv')"


def read_unpacked_files(catalog: DataFrame, feed: Feed, out_dir: str) -> DataFrame:
    """Read, in chunks, the catalogued files that match the feed's file name pattern."""
    return load_file_chunks(
        spread(catalog.filter(_is_data_file(feed)), "location"), f"{out_dir}/files"
    )


def parse_feed_lines(
    files: DataFrame, feed: Feed, quarantine_path: str, settings: Settings
) -> DataFrame:
    """Parse a feed's files and return the valid lines with lineage. Write invalid lines to ``quarantine_path``."""
    files = files.filter(_is_data_file(feed))
    if feed == WEATHER:
        files = assign(files, station=_STATION_EXPR)
    parsed = materialize(parse_files(files, get_feed_layout(feed, settings)), "lines")
    invalid_lines = select_columns(
        parsed.filter("reason IS NOT NULL"), *MEMBER_KEYS, "line_no", "reason", "line"
    )
    StoredTable(files.sparkSession, quarantine_path).replace(invalid_lines)
    return parsed.filter("reason IS NULL").drop("reason", "line")


def ingest_price_archives(
    downloads: DataFrame,
    predicate: str,
    out_dir: str,
    dataset_name: str,
    settings: Settings,
) -> DataFrame:
    """Unpack and parse the price archives that match ``predicate``, and report missing month folders.

    The catalog, quarantine and report paths are derived from ``dataset_name``.
    """
    catalog = unpack_and_catalog(
        downloads.filter(predicate), out_dir, f"{dataset_name}_archives"
    )
    unpacked_folders = catalog.selectExpr(
        "market_id", f"{_FEED_EXPR} AS feed", "split(location, '/')[2] AS month_key"
    )
    feeds = [feed.archive for feed in PRICE_FEEDS]
    months = range(1, 13)
    zonal_archives, plant_archives = (
        list_expected_archives(downloads, feeds, settings.years, months, zonal)
        for zonal in (True, False)
    )
    expected_folders = (
        zonal_archives.unionByName(plant_archives)
        .filter(predicate)
        .drop("archive_path")
    )
    report = StoredTable(
        downloads.sparkSession, f"{out_dir}/reports/missing_{dataset_name}_folders"
    )
    files = read_unpacked_files(catalog, DAY_AHEAD_PRICES, out_dir)
    lines, _ = run_concurrently(
        downloads.sparkSession,
        lambda: parse_feed_lines(
            files,
            DAY_AHEAD_PRICES,
            f"{out_dir}/quarantine/{dataset_name}_files",
            settings,
        ),
        lambda: report.replace(expected_folders.subtract(unpacked_folders)),
    )
    return lines


def read_price_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read zonal and plant price files from their unpacked month folders into one typed table with lineage."""
    downloads = read_table(spark, data_dir, "feed_archives")
    lines = ingest_price_archives(
        downloads,
        archive_feed_predicate(PRICE_FEEDS, settings),
        resolve_output_folder(spark, out_dir),
        "price",
        settings,
    )
    return select_columns(
        assign(lines, feed=_FEED_EXPR),
        *MEMBER_KEYS,
        "line_no",
        "feed",
        *get_feed_layout(DAY_AHEAD_PRICES, settings).columns,
    )


def _read_from_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    feed: Feed,
    settings: Settings,
) -> DataFrame:
    quarantine_prefix = (
        f"{resolve_output_folder(spark, out_dir)}/quarantine/{feed.archive}"
    )
    downloads = read_table(spark, data_dir, "feed_archives").filter(
        archive_feed_predicate([feed], settings)
    )
    files = extract_chunks(
        select_latest_downloads(downloads, f"{quarantine_prefix}_archives")
    )
    return parse_feed_lines(files, feed, f"{quarantine_prefix}_files", settings)


def read_load_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read real-time load files directly from their archives into one typed table with lineage."""
    return _read_from_archives(spark, data_dir, out_dir, REALTIME_LOADS, settings)


def read_forecast_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read wide load forecast files, whose zone headers vary in spelling and order, into one typed table."""
    return _read_from_archives(spark, data_dir, out_dir, LOAD_FORECASTS, settings)


def read_weather_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Read the timestamp and three measurements from each station file, deriving the station from the file name."""
    lines = _read_from_archives(spark, data_dir, out_dir, WEATHER, settings)
    return select_columns(
        lines,
        "market_id",
        "station",
        "line_no",
        *get_feed_layout(WEATHER, settings).columns,
    )


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each feed's distinct headers to detect schema drift (renamed, reordered or added columns) before loading."""
    files = extract_members(
        select_latest_downloads(read_table(spark, data_dir, "feed_archives")),
        first_lines=True,
    )
    headers = with_header(
        files.filter("endswith(member, '.csv') AND length(content) > 0")
    )
    layouts = aggregate(
        assign(headers, feed=_FEED_EXPR, header="array_join(header, '|')"),
        ["feed", "header"],
        files="count(*)",
        markets="count(DISTINCT market_id)",
        first_member="min(member)",
        last_member="max(member)",
    )
    return assign(
        layouts,
        usual="row_number() OVER (PARTITION BY feed ORDER BY files DESC, header) = 1",
    )
