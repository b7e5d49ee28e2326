"""Build scaled training and test sets. Scalers are fitted on the combined training rows of all markets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from wattloom.feeds import all_features, core_features
from wattloom.functions.sql import assign, literal, select_columns
from wattloom.operators.reshape import union_by_name
from wattloom.operators.scaling import SCALINGS, Scalers, fit_scaler_stages
from wattloom.plans.supervised import (
    BASE_COLUMNS,
    load_gap_filled_anchors,
    supervised_rows,
    unfilled_report_table,
)
from wattloom.settings import DAY, DEFAULTS, Settings
from wattloom.sources.scratch import resolve_output_folder, working_tables
from wattloom.sources.store import PublishedTable, StoredTable

TRAINING_STAGE = "training_table"
EXPORT = "training_sets"
IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"
_PARTITION_VALUES = {"scaling": tuple(SCALINGS), "split": ("train", "test")}


def scaler_table(spark: SparkSession, out_dir: str, owner: str) -> StoredTable:
    """Return the scaler table for a dataset or job. Each has its own because their features and data may differ."""
    return StoredTable(spark, f"{out_dir}/scalers/{owner}")


def _fit_training_scalers(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return fit_scaler_stages(rows.filter(IS_TRAIN), [*features, "label"])


@dataclass(frozen=True)
class TrainingSet:
    """Materialized unscaled rows with ``split`` and ``label``, plus their scalers. Scaling is applied as a projection."""

    rows: DataFrame
    features: list[str]
    scalers: Scalers

    @classmethod
    def from_rows(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        save_to: StoredTable | None = None,
    ) -> TrainingSet:
        """Fit scalers on materialized rows. If ``save_to`` is set, save them there and use the reloaded values."""
        scaler_params = _fit_training_scalers(rows, features)
        return cls(
            rows,
            list(features),
            Scalers.from_table(
                save_to.replace(scaler_params) if save_to else scaler_params
            ),
        )

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        data_dir: str,
        settings: Settings,
        features: Sequence[str] | None = None,
        save_to: StoredTable | None = None,
        lag: timedelta = DAY,
        report_to: StoredTable | None = None,
        with_test: bool = True,
    ) -> TrainingSet:
        """Build a training set from the raw feeds using the given features, or all features by default.

        All-null features are written to ``report_to``, including those of markets with no supervised rows.
        Jobs that skip evaluation can set ``with_test=False`` to materialize only the training rows.
        """
        features = (
            all_features(settings)
            if features is None
            else list(dict.fromkeys(features))
        )
        with working_tables() as materialize_in_outer_scope:
            filled = load_gap_filled_anchors(spark, data_dir, features, settings)
            if report_to:
                report_to.replace(filled.unfilled())
            rows = filled.supervised_rows(features, lag)
            rows = materialize_in_outer_scope(
                rows if with_test else rows.filter(IS_TRAIN), "supervised", series=True
            )
        return cls.from_rows(rows, features, save_to)

    @property
    def train_rows(self) -> int:
        return self.scalers.count("label")

    def narrowed(self, features: Sequence[str]) -> TrainingSet:
        """Return a training set with the same rows and only the given features."""
        return TrainingSet(
            self.rows.drop(*set(self.features) - set(features)),
            list(features),
            self.scalers,
        )

    def scaled(self, scaling: str) -> DataFrame:
        """Return the rows with the label and features scaled. Nulls are preserved."""
        return self.scalers.apply(self.rows, scaling, [*self.features, "label"])

    def model_rows(self, scaling: str = "standard") -> DataFrame:
        """Return scaled model input, imputing null features with the training mean. ``actual`` is the unscaled label."""
        rows = self.rows.selectExpr("*", "label AS actual")
        return self.scalers.apply(
            rows, scaling, [*self.features, "label"], fill_with_mean=True
        )

    def in_all_scalings(self) -> DataFrame:
        """Return each row once per scaling method. Filtering on ``scaling`` prunes the union to a single projection."""
        rows = union_by_name(
            assign(self.scaled(scaling), scaling=literal(scaling))
            for scaling in SCALINGS
        )
        return select_columns(rows, "scaling", *BASE_COLUMNS, *self.features)

    def export(self, out_dir: str) -> None:
        """Export the rows for external model training as plain Parquet, partitioned by scaling and split."""
        table = PublishedTable(self.rows.sparkSession, f"{out_dir}/{EXPORT}")
        table.replace(self.in_all_scalings(), _PARTITION_VALUES)


def load_training_set(spark: SparkSession, out_dir: str, scaling: str) -> DataFrame:
    """Load an exported training set for one scaling method. The other partitions are pruned."""
    if scaling not in SCALINGS:
        raise ValueError(f"unknown scaling {scaling!r}; choose from {list(SCALINGS)}")
    return (
        PublishedTable(spark, f"{out_dir}/{EXPORT}")
        .read()
        .filter(f"scaling = {literal(scaling)}")
        .drop("scaling")
    )


def write_training_table(
    training_set: TrainingSet, out_dir: str, tag: str = ""
) -> DataFrame:
    """Write the training table, partitioned by scaling and split, and return its rows."""
    table = StoredTable(training_set.rows.sparkSession, f"{out_dir}/{TRAINING_STAGE}")
    return table.replace(training_set.in_all_scalings(), _PARTITION_VALUES, tag)


@working_tables()
def training_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fill, lag, split and scale the features, then write training and test rows for all three scaling methods."""
    out_dir = resolve_output_folder(spark, out_dir)
    scaler_store = scaler_table(spark, out_dir, TRAINING_STAGE)
    report_table = unfilled_report_table(spark, out_dir, TRAINING_STAGE)
    training_set = TrainingSet.build(
        spark, data_dir, settings, save_to=scaler_store, report_to=report_table
    )
    return write_training_table(training_set, out_dir)


@working_tables()
def fit_scalers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit the standard, min-max and chained scalers on the training rows and save them for downstream stages."""
    features = all_features(settings)
    scaler_params = _fit_training_scalers(
        supervised_rows(spark, data_dir, features, settings), features
    )
    return scaler_table(
        spark, resolve_output_folder(spark, out_dir), "fit_scalers"
    ).replace(scaler_params)


@working_tables()
def export_training_sets(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    features: Sequence[str] | None = None,
    scaling: str = "minmax",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export train and test sets of the given features for all three scaling methods and load the requested one."""
    out_dir = resolve_output_folder(spark, out_dir)
    features = features or core_features(settings)
    TrainingSet.build(
        spark, data_dir, settings, features, scaler_table(spark, out_dir, EXPORT)
    ).export(out_dir)
    return load_training_set(spark, out_dir, scaling)


def restore_training_units(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    scaling: str = "both",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Inverse-transform an exported training set to prices and megawatts using only its saved scalers."""
    out_dir = resolve_output_folder(spark, out_dir)
    exported = export_training_sets(
        spark, data_dir, out_dir, scaling=scaling, settings=settings
    )
    scalers = Scalers.from_table(scaler_table(spark, out_dir, EXPORT).read())
    return scalers.undo(exported, scaling, ["label", *core_features(settings)])
