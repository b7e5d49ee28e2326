"""Issue each market's next-day price forecast from a saved model, using only data available at issue time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import (
    ALL_FEEDS,
    DAY_AHEAD_PRICES,
    MARKET_KEYS,
    MARKET_TIME_KEYS,
    REALTIME_FEEDS,
    Feed,
    all_features,
    day_ahead_feature,
    target_feature,
)
from wattloom.functions.sql import aggregate, assign, literal, quoted
from wattloom.models.regressors import fit_ridge
from wattloom.plans.features import (
    Anchors,
    TablesByFeed,
    build_consolidated_table,
    get_day_ahead_spans,
    read_feeds,
)
from wattloom.plans.lines import get_valid_lines
from wattloom.plans.supervised import GapFilledAnchors
from wattloom.session import create_small_dataframe
from wattloom.settings import DAY, DEFAULTS, Settings
from wattloom.sources.scratch import materialize, resolve_output_folder, working_tables
from wattloom.sources.store import KeyedTable, StoredTable

_FORECAST_KEYS = ("market_id", "issued_ts", "ts")
_RIDGE_PENALTY = 0.001


def build_point_in_time_rows(lines: TablesByFeed, settings: Settings) -> DataFrame:
    """Build supervised rows as of ``issued_ts``, a day before the market's last step, excluding later real-time data."""
    spans = get_day_ahead_spans(
        get_valid_lines(lines[DAY_AHEAD_PRICES], DAY_AHEAD_PRICES, settings), settings
    )
    issue_times = materialize(
        spans.selectExpr(*MARKET_KEYS, f"span_end - {literal(DAY)} AS issued_ts"),
        "issues",
    )

    def build_point_in_time_table(feed: Feed) -> DataFrame:
        table = build_consolidated_table(lines[feed], feed, settings)
        if feed in REALTIME_FEEDS:
            return (
                table.join(issue_times, list(MARKET_KEYS))
                .filter("ts <= issued_ts")
                .drop("issued_ts")
            )
        return table

    anchors = Anchors.build(
        issue_times.sparkSession, ALL_FEEDS, build_point_in_time_table, settings
    )
    return (
        GapFilledAnchors.of(anchors)
        .supervised_rows(all_features(settings))
        .join(issue_times, list(MARKET_KEYS))
    )


def fit_price_model(history: DataFrame, features: list[str]) -> DataFrame:
    """Fit a ridge regression and return a table of ``feature``, ``weight`` and ``fill`` (the mean, to impute nulls).

    The row with a null feature holds the intercept, which is null if ``history`` is empty.
    """
    mean_exprs = {feature: f"nvl(avg({quoted(feature)}), 0)" for feature in features}
    fill_values = aggregate(history, [], **mean_exprs).first().asDict()
    model = fit_ridge(history.fillna(fill_values), features, _RIDGE_PENALTY)
    rows = [{"weight": model.constant}]
    for _, ridge in model.terms:
        rows = [{"weight": ridge.intercept}]
        rows += [
            {"feature": f, "weight": weight, "fill": fill_values[f]}
            for f, weight in zip(features, ridge.coefficients)
        ]
    return create_small_dataframe(
        history.sparkSession, rows, "feature string, weight double, fill double"
    )


def issue_forecasts(rows: DataFrame, model: DataFrame, settings: Settings) -> DataFrame:
    """Score the rows after their ``issued_ts`` with a model table from :func:`fit_price_model`."""
    terms = [
        (
            f"{literal(weight)} * nvl({quoted(feature)}, {literal(fill_value)})"
            if feature
            else literal(weight)
        )
        for feature, weight, fill_value in model.dropna(subset="weight")
        .orderBy("feature")
        .collect()
    ]
    scored = assign(
        rows.filter("ts > issued_ts"),
        day_ahead=quoted(day_ahead_feature(settings)),
        previous_day=quoted(target_feature(settings)),
        predicted=" + ".join(terms) or "double(NULL)",
    )
    return scored.select(
        *MARKET_TIME_KEYS, "issued_ts", "day_ahead", "previous_day", "predicted"
    )


@working_tables()
def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Issue each market's price forecast for its last day-ahead day, before that day's real-time values are known.

    One model is fitted on all markets' earlier rows, saved and reloaded. Weather observations are a proxy for weather
    forecasts. Predictions are upserted by market, issue time and target time, so a rerun replaces the same rows.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    point_in_time_rows = build_point_in_time_rows(
        read_feeds(spark, data_dir, settings), settings
    )
    rows = materialize(point_in_time_rows, "supervised", series=True)
    model_table = StoredTable(spark, f"{out_dir}/models/next_day_forecast")
    model_table.replace(
        fit_price_model(rows.filter("ts <= issued_ts"), all_features(settings))
    )
    forecasts = issue_forecasts(rows, model_table.read(), settings)
    forecast_table = KeyedTable(
        spark, f"{out_dir}/predictions/next_day_forecast", _FORECAST_KEYS, "issued_ts"
    )
    forecast_table.append(forecasts)
    return forecast_table.last_written().select(*forecasts.columns)
