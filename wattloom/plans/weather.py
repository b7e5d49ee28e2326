"""Weather station reports: parsing, deduplication, outage detection and resampling.

Each station corresponds to one file within a market. Station timestamps use standard time all year (no DST).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import MARKET_KEYS, MARKET_TIME_KEYS, WEATHER
from wattloom.functions.numbers import parse_decimal
from wattloom.functions.sql import aggregate, assign, literal, select_columns
from wattloom.functions.times import (
    MICROSECOND,
    floor_time,
    from_fixed_offset,
    on_grid,
    to_micros,
)
from wattloom.operators.dedup import Keep, deduplicate
from wattloom.operators.fill import fill, linear_to_edges, resample
from wattloom.operators.quality import filter_long_null_runs, profile_null_runs
from wattloom.operators.reshape import pivot_wide, unpivot
from wattloom.operators.series import row_axis, time_axis
from wattloom.plans.lines import read_feed
from wattloom.settings import DAY, DEFAULTS, WEEK, Settings
from wattloom.sources.csv_export import write_flat_csv
from wattloom.sources.scratch import materialize, resolve_output_folder, working_tables
from wattloom.sources.store import StoredTable, VersionedFolder

STATION_KEYS = ("market_id", "file_path")
STATION_TIME_KEYS = (*STATION_KEYS, "ts")
MEASURES = tuple(WEATHER.measures)
_LINE_AXIS = row_axis("line_no")


def station_file_sql(station: str) -> str:
    """Return a SQL expression for a station's file name."""
    return f"concat('Zone', {station}, '.csv')"


def parse_readings(reports: DataFrame, settings: Settings) -> DataFrame:
    """Drop reports without a timestamp, add the UTC ``ts`` and parse each measure as a number or null."""
    dtypes = dict(reports.dtypes)
    parse_exprs = {m: parse_decimal(m) for m in MEASURES if dtypes[m] == "string"}
    ts = from_fixed_offset("time_stamp", settings.standard_utc_offset)
    return select_columns(
        assign(reports.filter("time_stamp IS NOT NULL"), ts=ts, **parse_exprs),
        *STATION_TIME_KEYS,
        "line_no",
        *MEASURES,
    )


def drop_ambiguous_readings(reports: DataFrame, settings: Settings) -> DataFrame:
    """Parse readings and drop all that share a station and timestamp, since none of the duplicates can be trusted."""
    readings = parse_readings(reports, settings)
    return deduplicate(
        readings,
        STATION_TIME_KEYS,
        ["line_no"],
        "none",
        time="ts",
        weeks=WEATHER.chunk_weeks,
    ).drop("copies")


def profile_outages(readings: DataFrame, settings: Settings) -> DataFrame:
    """Compute the line count, null count and longest null run (in file order) per station and measure.

    ``dropped`` flags series whose longest run exceeds the outage threshold.
    """
    return profile_null_runs(readings, STATION_KEYS, MEASURES, _LINE_AXIS).selectExpr(
        *STATION_KEYS,
        "series AS measure",
        "row_count AS lines",
        "nulls",
        "longest_run",
        f"longest_run > {settings.longest_weather_outage} AS dropped",
    )


def _filter_known_stations(readings: DataFrame, settings: Settings) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN {station_file_sql(literal(s))} THEN {literal(s)}"
        for s in settings.stations
    )
    return assign(readings, station=f"CASE file_path {when_clauses} END").filter(
        "station IS NOT NULL"
    )


def pivot_stations_by_time(readings: DataFrame, settings: Settings) -> DataFrame:
    """Pivot known stations' readings to one row per market and timestamp, with a column per measure and station.

    The ``stations`` column counts the stations that reported at each timestamp.
    """
    known_readings = _filter_known_stations(readings, settings)
    return pivot_wide(
        known_readings,
        MARKET_TIME_KEYS,
        "station",
        settings.stations,
        MEASURES,
        extra={"stations": "count(*)"},
    )


def pivot_stations_by_step(readings: DataFrame, settings: Settings) -> DataFrame:
    """Pivot like :func:`pivot_stations_by_time`, but by grid step.

    An off-grid report ensures that the preceding step has a row, but contributes no values.
    """
    snapped = assign(
        _filter_known_stations(readings, settings),
        station=f"if({on_grid('ts', settings.step)}, station, NULL)",
        ts=floor_time("ts", settings.step),
    )
    weeks = WEATHER.chunk_weeks
    return pivot_wide(
        snapped,
        MARKET_TIME_KEYS,
        "station",
        settings.stations,
        MEASURES,
        time="ts",
        weeks=weeks,
    )


def mask_long_outage_series(
    reports: DataFrame, settings: Settings, report_table: StoredTable | None = None
) -> DataFrame:
    """Drop ambiguous readings and null out any series with an outage longer than the threshold.

    The outage profile is written to ``report_table``, if given.
    """
    readings = materialize(
        drop_ambiguous_readings(reports, settings), "readings", series=True
    )
    profile = profile_outages(readings, settings)
    if report_table:
        profile = report_table.replace(profile)
    dropped_measures = materialize(
        aggregate(
            profile.filter("dropped"), STATION_KEYS, dropped="collect_list(measure)"
        ),
        "dropped",
    )
    mask_exprs = {
        m: f"if(array_contains(dropped, {literal(m)}), NULL, {m})" for m in MEASURES
    }
    return assign(
        readings.join(dropped_measures, list(STATION_KEYS), "left"), **mask_exprs
    ).drop("dropped")


def build_weather_knots(
    readings: DataFrame, settings: Settings, columns: list[str] | None = None
) -> DataFrame:
    """Build gap-filled rows for the grid steps that have reports. Other steps interpolate linearly between these."""
    columns = columns or list(WEATHER.columns(settings))
    steps = select_columns(
        pivot_stations_by_step(readings, settings), *MARKET_TIME_KEYS, *columns
    )
    return fill(
        steps,
        MARKET_KEYS,
        columns,
        linear_to_edges,
        time_axis(chunk=WEATHER.chunk_weeks * WEEK),
    )


@working_tables()
def store_clean_weather(
    reports: DataFrame, out_dir: str, settings: Settings, tag: str = ""
) -> DataFrame:
    """Write the outage profile and the gap-filled weather grid, and return the grid."""
    spark = reports.sparkSession
    readings = mask_long_outage_series(
        reports, settings, StoredTable(spark, f"{out_dir}/reports/weather_outages")
    )
    columns = list(WEATHER.columns(settings))
    grid = resample(
        pivot_stations_by_step(readings, settings),
        MARKET_KEYS,
        columns,
        settings.step,
        linear_to_edges,
    )
    return StoredTable(spark, f"{out_dir}/{WEATHER.stage}").replace(grid, tag=tag)


def clean_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Resample raw station reports to a gap-filled weather grid, nulling out series with long outages.

    Only readings that fall exactly on a grid step are used. Writes the table, the outage profile and a CSV per market.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    grid = store_clean_weather(
        read_feed(spark, data_dir, WEATHER, settings), out_dir, settings
    )
    headers = {
        column: f"{header}_{station}"
        for column, (header, station) in WEATHER.columns(settings).items()
    }
    with VersionedFolder(spark, f"{out_dir}/csv/{WEATHER.stage}").writing() as commit:
        write_flat_csv(
            grid,
            commit.path,
            headers,
            wall_time=f"(ts + {literal(settings.standard_utc_offset)})",
        )
    return grid


def weather_grid_all_readings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample weather including off-grid readings, so that stations reporting between steps are retained."""
    readings = mask_long_outage_series(
        read_feed(spark, data_dir, WEATHER, settings), settings
    )
    wide_df = pivot_stations_by_time(readings, settings)
    columns = list(WEATHER.columns(settings))
    return resample(
        wide_df, MARKET_KEYS, columns, settings.step, linear_to_edges, use_off_grid=True
    )


def weather_dedup(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: Keep = "first",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse readings and deduplicate by station and timestamp, keeping the first, last or none of the duplicates."""
    readings = parse_readings(read_feed(spark, data_dir, WEATHER, settings), settings)
    return select_columns(
        deduplicate(readings, STATION_TIME_KEYS, ["line_no"], keep),
        *STATION_TIME_KEYS,
        "line_no",
        "copies",
        *MEASURES,
    )


def weather_outer_align(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Align each market's stations on the union of their timestamps, without outage masking or gap filling."""
    readings = drop_ambiguous_readings(
        read_feed(spark, data_dir, WEATHER, settings), settings
    )
    return pivot_stations_by_time(readings, settings)


def weather_series_screen(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each weather series: its outages, whether cleaning drops it, and its count of non-null on-grid values."""
    readings = materialize(
        drop_ambiguous_readings(
            read_feed(spark, data_dir, WEATHER, settings), settings
        ),
        "readings",
    )
    count_exprs = {
        m: f"count_if({m} IS NOT NULL AND {on_grid('ts', settings.step)})"
        for m in MEASURES
    }
    on_grid_counts = unpivot(
        aggregate(readings, STATION_KEYS, **count_exprs),
        STATION_KEYS,
        dict(zip(MEASURES, MEASURES)),
        "measure",
        "on_grid",
    )
    return profile_outages(readings, settings).join(
        on_grid_counts, [*STATION_KEYS, "measure"]
    )


def weather_previous_day_fill(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Impute each reading in a long outage with the latest non-null value from the same time on an earlier day."""
    readings = materialize(
        drop_ambiguous_readings(
            read_feed(spark, data_dir, WEATHER, settings), settings
        ),
        "readings",
    )
    series_keys = [*STATION_KEYS, "measure"]
    long_df = unpivot(
        readings,
        [*STATION_TIME_KEYS, "line_no"],
        dict(zip(MEASURES, MEASURES)),
        "measure",
        "value",
    )
    outages = filter_long_null_runs(
        long_df, series_keys, "value", settings.longest_weather_outage, _LINE_AXIS
    )
    candidates = outages.unionByName(long_df.filter("value IS NOT NULL"))
    # A station has one reading per timestamp, so each window partition holds at most one row per day.
    time_of_day = f"pmod({to_micros('ts')}, {DAY // MICROSECOND}L)"
    lookback_window = f"OVER (PARTITION BY {', '.join(series_keys)}, {time_of_day} ORDER BY ts ROWS UNBOUNDED PRECEDING)"
    imputed = assign(
        candidates,
        source_ts=f"max(if(value IS NULL, NULL, ts)) {lookback_window}",
        borrowed=f"last(value, true) {lookback_window}",
    )
    return imputed.filter("value IS NULL").selectExpr(
        *series_keys, "ts", "source_ts", "borrowed AS value"
    )
