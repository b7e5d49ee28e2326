"""Tables maintained by native streaming aggregations, with state kept in Spark's state store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import WEATHER
from wattloom.functions.sql import aggregate, assign
from wattloom.functions.times import floor_time
from wattloom.operators.changes import DELETED
from wattloom.operators.metrics import forecast_errors
from wattloom.plans.evaluation import build_prediction_pairs
from wattloom.plans.weather import MEASURES, STATION_TIME_KEYS, parse_readings
from wattloom.settings import DAY, DEFAULTS, Settings
from wattloom.sources.scratch import resolve_output_folder
from wattloom.sources.store import KeyedTable
from wattloom.sources.tables import read_table
from wattloom.streaming.replay import DEFAULT_NUM_BATCHES, replay
from wattloom.streaming.upkeep import TableMaintainer


def maintain_weather_readings(
    reports: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> TableMaintainer:
    """Maintain parsed readings per station and timestamp. A second report for a key permanently deletes its row."""
    first_value_exprs = {
        column: f"first({column})" for column in ("line_no", *MEASURES)
    }
    readings = aggregate(
        parse_readings(reports, settings),
        STATION_TIME_KEYS,
        **first_value_exprs,
        **{DELETED: "count(*) > 1"},
    )
    table = KeyedTable(
        reports.sparkSession, f"{out_dir}/weather_readings", STATION_TIME_KEYS
    )
    return TableMaintainer(readings, table, settings=settings)


def stream_weather_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse weather reports as they arrive, retracting a reading if its station reports the same timestamp again."""
    out_dir = resolve_output_folder(spark, out_dir)
    reports = replay(spark, data_dir, WEATHER.table, out_dir, batches)
    return maintain_weather_readings(reports, out_dir, settings).catch_up()


def maintain_forecast_errors(
    outputs: DataFrame, runs: DataFrame, out_dir: str, settings: Settings = DEFAULTS
) -> TableMaintainer:
    """Maintain forecast error metrics per run and UTC day, in price units.

    ``runs`` is a static table. Duplicate outputs are counted once.
    """
    keys = ["run_id", "day_start"]
    pairs_df = assign(
        build_prediction_pairs(outputs, runs, settings), day_start=floor_time("ts", DAY)
    )
    metrics_df = forecast_errors(pairs_df, keys, ["pairs", "mae", "mse"])
    return TableMaintainer(
        metrics_df,
        KeyedTable(outputs.sparkSession, f"{out_dir}/daily_forecast_errors", keys),
        settings=settings,
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batches: int = DEFAULT_NUM_BATCHES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Monitor each run's daily forecast error in price units while its outputs stream in."""
    out_dir = resolve_output_folder(spark, out_dir)
    outputs = replay(spark, data_dir, "run_outputs", out_dir, batches)
    return maintain_forecast_errors(
        outputs, read_table(spark, data_dir, "model_runs"), out_dir, settings
    ).catch_up()
