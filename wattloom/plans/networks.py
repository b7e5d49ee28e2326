"""Score rows and extract features with saved networks. Their four channels are the target zone's prices and loads."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import MARKET_TIME_KEYS, core_features
from wattloom.functions.sql import assign, listed
from wattloom.models.networks import (
    load_layers,
    map_windows,
    misshapen_layers,
    score_rows,
    separable_convolutions,
    weekly_convolutions,
)
from wattloom.plans.sequences import folded_horizon_windows, labelled_blocks
from wattloom.plans.supervised import SPLIT_KEYS
from wattloom.plans.training import IS_TEST, TrainingSet
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.scratch import resolve_output_folder
from wattloom.sources.store import StoredTable
from wattloom.sources.tables import read_table


def score_saved_network(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score all test rows with the saved dense network, invert the label scaling and report layer shape mismatches."""
    weights = read_table(spark, data_dir, "network_weights")
    report_table = StoredTable(
        spark, f"{resolve_output_folder(spark, out_dir)}/reports/misshapen_layers"
    )
    report_table.replace(misshapen_layers(weights, "dense"))
    dataset = TrainingSet.build(spark, data_dir, settings, core_features(settings))
    inputs = (
        dataset.model_rows()
        .filter(IS_TEST)
        .selectExpr(
            *MARKET_TIME_KEYS, "actual", f"array({listed(dataset.features)}) AS x"
        )
    )
    scored = score_rows(inputs, load_layers(weights, "dense"), "scaled_output")
    return assign(
        scored, predicted=dataset.scalers.unscaled("standard", "label", "scaled_output")
    )


def separable_convolution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract features from standard-scaled blocks with the saved separable convolutions and max pooling."""
    layers = load_layers(read_table(spark, data_dir, "network_weights"), "conv1d")
    dataset = TrainingSet.build(spark, data_dir, settings, core_features(settings))
    inputs = assign(dataset.scaled("standard"), x=f"array({listed(dataset.features)})")
    blocks = labelled_blocks(inputs, ["x"], settings).select(*SPLIT_KEYS, "block", "x")
    shape = settings.window_steps, len(dataset.features)
    return map_windows(
        blocks,
        shape,
        partial(separable_convolutions, layers=layers),
        ["position", "channel"],
    )


def weekly_convolution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract features from windows reshaped to one row per week with the saved 2D convolutions and max pooling."""
    layers = load_layers(read_table(spark, data_dir, "network_weights"), "conv2d")
    windows = folded_horizon_windows(spark, data_dir, settings=settings).select(
        *SPLIT_KEYS, "start", "x"
    )
    shape = settings.window_weeks, settings.week_steps, len(core_features(settings))
    return map_windows(
        windows,
        shape,
        partial(weekly_convolutions, layers=layers),
        ["tile_row", "tile_column", "channel"],
    )
