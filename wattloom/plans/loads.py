"""Gap filling, scaling and forecast evaluation for zone load series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    LOAD_FORECASTS,
    MARKET_KEYS,
    MARKET_TIME_KEYS,
    REALTIME_LOADS,
    ZONE_KEYS,
    ZONE_TIME_KEYS,
)
from wattloom.functions.sql import aggregate, assign, literal, select_columns, quoted
from wattloom.functions.times import floor_time
from wattloom.operators.dedup import keep_last
from wattloom.operators.fill import backward, forward, linear, resample
from wattloom.operators.metrics import forecast_errors
from wattloom.operators.reshape import pivot_wide, wide_column_name
from wattloom.operators.scaling import fit_scaler_stages
from wattloom.operators.series import AXIS_COLUMN, Point, find_neighbours, with_position
from wattloom.plans.lines import (
    line_value_exprs,
    read_feed,
    timed_lines,
    build_wide_table,
    winning_lines,
)
from wattloom.plans.supervised import with_split
from wattloom.settings import DEFAULTS, HOUR, Settings
from wattloom.sources.scratch import materialize, resolve_output_folder
from wattloom.sources.store import StoredTable

# A forecast file name starts with its issue date (YYYYMMDD), right after the month folder.
_ISSUE_DATE_EXPR = "regexp_extract(file_path, '^[^/]*/([0-9]{8})', 1)"


def fill_load_gaps(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fill gaps in irregular load series four ways: interpolation by time and position, forward and backward fill."""
    wide_df = build_wide_table(
        read_feed(spark, data_dir, REALTIME_LOADS, settings), REALTIME_LOADS, settings
    )
    load_columns = {zone: wide_column_name("load", zone) for zone in settings.zones}
    numbered = materialize(
        with_position(materialize(wide_df, "loads"), MARKET_KEYS), "numbered-loads"
    )
    position_exprs = {
        f"position_{c}": f"if({quoted(c)} IS NULL, NULL, double(position))"
        for c in load_columns.values()
    }
    neighbours = find_neighbours(
        assign(numbered, **position_exprs),
        MARKET_KEYS,
        [*load_columns.values(), *position_exprs],
    )
    stack_rows = []
    for (zone, column), position_col in zip(load_columns.items(), position_exprs):
        before = neighbours.before[column]
        after = neighbours.after[column]
        by_position = Point(neighbours.before[position_col].value, before.value), Point(
            neighbours.after[position_col].value, after.value
        )
        fill_exprs = [
            linear(AXIS_COLUMN, before, after),
            linear("position", *by_position),
        ]
        fill_exprs += [
            forward(AXIS_COLUMN, before, after),
            backward(AXIS_COLUMN, before, after),
        ]
        stack_rows.append(
            ", ".join(
                [
                    literal(zone),
                    quoted(column),
                    *(f"coalesce({quoted(column)}, {expr})" for expr in fill_exprs),
                ]
            )
        )
    output_columns = ["load_mw", "by_time", "by_position", "forward", "backward"]
    long_df = neighbours.rows.selectExpr(
        *MARKET_TIME_KEYS,
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (zone, {', '.join(output_columns)})",
    )
    return select_columns(long_df, *ZONE_TIME_KEYS, *output_columns)


def scale_each_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Scale each zone's load by its own training statistics, so that large and small zones become comparable."""
    deduplicated = winning_lines(
        read_feed(spark, data_dir, REALTIME_LOADS, settings), REALTIME_LOADS, settings
    )
    loads = materialize(
        with_split(deduplicated, settings).selectExpr(
            *ZONE_TIME_KEYS, "split", "load AS load_mw"
        ),
        "loads",
    )
    fitted_scalers = fit_scaler_stages(
        loads.filter("split = 'train'"), ["load_mw"], ZONE_KEYS
    )
    saved_scalers = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/series_scalers"
    ).replace(fitted_scalers)
    stages = ["standard", "minmax"]
    zone_scalers = materialize(
        pivot_wide(saved_scalers, ZONE_KEYS, "stage", stages, ["shift", "scale"]),
        "scalers",
    )
    scaled_exprs = (
        f"(load_mw - shift_{stage}) / scale_{stage} AS {stage}" for stage in stages
    )
    return loads.join(zone_scalers, list(ZONE_KEYS), "left").selectExpr(
        *loads.columns, *scaled_exprs
    )


def _get_issued_forecasts(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the last line per file and timestamp, with ``lead_days`` counted from the file's issue date."""
    valid_lines = assign(
        timed_lines(lines, LOAD_FORECASTS, settings).filter("reason IS NULL"),
        issued=_ISSUE_DATE_EXPR,
    )
    issue_date = "try_cast(concat_ws('-', left(issued, 4), substr(issued, 5, 2), right(issued, 2)) AS date)"
    value_exprs = line_value_exprs(LOAD_FORECASTS, settings)
    forecasts = assign(
        valid_lines,
        lead_days=f"datediff(date(time_stamp), {issue_date})",
        **value_exprs,
    )
    keys = [*MARKET_TIME_KEYS, "file_path"]
    return keep_last(
        select_columns(forecasts, *keys, "line_no", "lead_days", *value_exprs),
        keys,
        ["line_no"],
    ).dropna(subset="lead_days")


def load_forecast_error_by_lead(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate every issued load forecast against the hourly mean real-time load, by lead time in days."""
    forecasts = _get_issued_forecasts(
        read_feed(spark, data_dir, LOAD_FORECASTS, settings), settings
    )
    loads = build_wide_table(
        read_feed(spark, data_dir, REALTIME_LOADS, settings), REALTIME_LOADS, settings
    )
    hour_expr = floor_time("ts", HOUR)
    mean_exprs = {
        column: f"avg({quoted(column)})" for column in REALTIME_LOADS.columns(settings)
    }
    actuals = aggregate(assign(loads, ts=hour_expr), MARKET_TIME_KEYS, **mean_exprs)
    stack_args = ", ".join(
        f"{literal(z)}, {quoted(z.lower())}, {quoted(wide_column_name('load', z))}"
        for z in settings.zones
    )
    pairs = (
        assign(forecasts, ts=hour_expr)
        .join(actuals, list(MARKET_TIME_KEYS))
        .selectExpr(
            "market_id",
            "lead_days",
            f"stack({len(settings.zones)}, {stack_args}) AS (zone, predicted, actual)",
        )
    )
    return forecast_errors(
        pairs.dropna(), [*ZONE_KEYS, "lead_days"], ["pairs", "bias", "mae", "mse"]
    )


def upsample_load_forecast(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forward-fill the latest hourly load forecasts to every grid step, up to the last forecast hour."""
    wide_df = build_wide_table(
        read_feed(spark, data_dir, LOAD_FORECASTS, settings), LOAD_FORECASTS, settings
    )
    return resample(
        wide_df,
        MARKET_KEYS,
        list(LOAD_FORECASTS.columns(settings)),
        settings.step,
        forward,
    )
