"""Input tables and their schemas. Each table is a ``<table>.parquet`` file or directory in the data directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wattloom.errors import SchemaError
from wattloom.sources.folders import Folder

_LINE_SCHEMA = {
    "market_id": "bigint",
    "file_path": "string",
    "line_no": "bigint",
    "time_stamp": "timestamp_ntz",
}
_PRICE_SCHEMA = {
    "name": "string",
    "ptid": "bigint",
    "lbmp": "double",
    "losses": "double",
    "congestion": "double",
}

SCHEMAS: dict[str, dict[str, str]] = {
    "realtime_prices": {**_LINE_SCHEMA, **_PRICE_SCHEMA},
    "day_ahead_prices": {**_LINE_SCHEMA, **_PRICE_SCHEMA, "congestion_cut": "double"},
    "realtime_loads": {
        **_LINE_SCHEMA,
        "time_zone": "string",
        "name": "string",
        "ptid": "bigint",
        "load_mw": "double",
    },
    "load_forecasts": _LINE_SCHEMA,
    "weather_reports": {
        **_LINE_SCHEMA,
        "drybulbtemperature": "string",
        "relativehumidity": "string",
        "windspeed": "string",
    },
    "feed_archives": {
        "archive_id": "bigint",
        "market_id": "bigint",
        "archive_path": "string",
        "landed_at": "timestamp_ntz",
        "content": "binary",
    },
    "model_runs": {
        "run_id": "bigint",
        "sweep_id": "bigint",
        "network": "string",
        "scaling": "string",
        "patience": "int",
        "label_scalers": "array<struct<shift:double,scale:double>>",
    },
    "epoch_losses": {
        "run_id": "bigint",
        "epoch": "int",
        "loss": "double",
        "val_loss": "double",
    },
    "run_outputs": {
        "run_id": "bigint",
        "sample_no": "bigint",
        "first_ts": "timestamp_ntz",
        "y_true": "array<double>",
        "y_pred": "array<double>",
    },
    "network_weights": {
        "network": "string",
        "layer": "int",
        "unit": "int",
        "bias": "double",
        "weights": "array<double>",
    },
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table and validate its schema.

    Extra columns are preserved because load forecasts have one column per zone.
    """
    df = spark.read.parquet(f"{data_dir}/{table}.parquet")
    require_columns(df, SCHEMAS[table], table)
    return df


def get_table_fingerprint(spark: SparkSession, data_dir: str, table: str) -> tuple:
    """Return a fingerprint that changes when an input table is moved, appended to or overwritten."""
    folder = Folder(spark, f"{data_dir}/{table}.parquet")
    return folder.uri, *folder.state()


def digest(*inputs: object) -> str:
    """Return a short hash of the inputs, such as table fingerprints and settings."""
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]


def require_columns(df: DataFrame, expected_schema: dict[str, str], table: str) -> None:
    """Raise :class:`SchemaError` if any expected columns are missing or have the wrong type, listing all of them."""
    actual_schema = dict(df.dtypes)
    mismatches = [
        f"{column} is {actual_schema.get(column, 'absent')}, not {expected_type}"
        for column, expected_type in expected_schema.items()
        if actual_schema.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
