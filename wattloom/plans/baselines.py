"""Baseline price forecasts for benchmarking models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from wattloom.feeds import (
    MARKET_KEYS,
    day_ahead_feature,
    price_features,
    target_feature,
)
from wattloom.functions.sql import aggregate, assign
from wattloom.functions.times import year_month
from wattloom.operators.metrics import forecast_errors
from wattloom.operators.reshape import unpivot
from wattloom.plans.lines import market_clock
from wattloom.plans.supervised import supervised_rows
from wattloom.plans.training import IS_TEST, IS_TRAIN
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import materialize

# Least squares of the label (y) on the day-ahead price (a) and the lagged price (b), without intercept.
_CROSS_PRODUCT_EXPRS = {
    "aa": "a * a",
    "ab": "a * b",
    "bb": "b * b",
    "ay": "a * actual",
    "by": "b * actual",
}
_DETERMINANT_EXPR = "if(ab * ab >= 0.999999D * aa * bb, NULL, aa * bb - ab * ab)"
_WEIGHT_EXPRS = {
    "day_ahead_weight": f"(ay * bb - by * ab) / {_DETERMINANT_EXPR}",
    "lagged_weight": f"(by * aa - ay * ab) / {_DETERMINANT_EXPR}",
}
_PREDICTION_EXPR = "day_ahead_weight * a + lagged_weight * b"


def _load_price_rows(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    rows = supervised_rows(spark, data_dir, price_features(settings), settings)
    renames = {
        "label": "actual",
        day_ahead_feature(settings): "a",
        target_feature(settings): "b",
    }
    return rows.withColumnsRenamed(renames).select(
        "market_id", "ts", "split", *renames.values()
    )


def _sums(rows: DataFrame, group_key: str) -> DataFrame:
    return aggregate(
        rows,
        [group_key],
        train_rows="count(*)",
        **{name: f"sum({sql})" for name, sql in _CROSS_PRODUCT_EXPRS.items()},
    )


def baseline_metrics(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the day-ahead price and the previous day's real-time price as forecasts on each market's test year."""
    test_df = _load_price_rows(spark, data_dir, settings).filter(IS_TEST)
    pairs = unpivot(
        test_df,
        [*MARKET_KEYS, "actual"],
        {"day_ahead": "a", "previous_day": "b"},
        "baseline",
        "predicted",
    )
    return forecast_errors(
        pairs.dropna(), [*MARKET_KEYS, "baseline"], ["pairs", "mae", "mse", "r2"]
    )


def market_linear_models(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and evaluate a least-squares regression per market on the day-ahead and previous-day prices.

    Weights and errors are null where the two prices are collinear in the training set.
    """
    rows = materialize(
        _load_price_rows(spark, data_dir, settings).dropna(subset=["a"]).drop("ts"),
        "prices",
    )
    models = assign(_sums(rows.filter(IS_TRAIN), "market_id"), **_WEIGHT_EXPRS).select(
        *MARKET_KEYS, *_WEIGHT_EXPRS
    )
    scored = assign(
        rows.join(materialize(models, "models"), list(MARKET_KEYS), "left"),
        error=f"{_PREDICTION_EXPR} - actual",
    )
    return aggregate(
        scored,
        MARKET_KEYS,
        train_rows=f"count_if({IS_TRAIN})",
        test_rows=f"count_if({IS_TEST})",
        **{weight: f"max({weight})" for weight in _WEIGHT_EXPRS},
        train_mse=f"avg(error * error) FILTER (WHERE {IS_TRAIN})",
        test_mse=f"avg(error * error) FILTER (WHERE {IS_TEST})",
    )


def monthly_backtest(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the two-price regression over the test year, refitting on all earlier rows before each month."""
    prices = _load_price_rows(spark, data_dir, settings).dropna(subset=["a"])
    month_expr = f"trunc(date({market_clock(settings).to_local('ts')}), 'month')"
    rows = materialize(
        assign(prices, month=month_expr).drop("market_id", "ts"), "prices"
    )

    test_months = (
        f"transform(sequence(1, 12), m -> make_date({settings.test_year}, m, 1))"
    )
    partial_sums = assign(
        _sums(rows, "month"),
        month=f"explode(filter({test_months}, later -> later > month))",
    )
    totals = aggregate(
        partial_sums,
        ["month"],
        **{name: f"sum({name})" for name in ("train_rows", *_CROSS_PRODUCT_EXPRS)},
    )
    # Safe to broadcast: one row per month of the test year, regardless of input size.
    models = broadcast(assign(totals, **_WEIGHT_EXPRS))

    scored = assign(
        rows.filter(IS_TEST).join(models, "month", "left"), predicted=_PREDICTION_EXPR
    )
    report = forecast_errors(
        scored,
        ["month"],
        ["mae", "mse"],
        train_rows="coalesce(max(train_rows), 0)",
        test_rows="count(*)",
        **{weight: f"max({weight})" for weight in _WEIGHT_EXPRS},
    )
    return assign(report, month=year_month("month"))
