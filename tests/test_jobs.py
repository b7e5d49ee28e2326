"""Tests for batch job behavior beyond the returned rows: persisted outputs, reports and input validation."""

import csv
import re
from datetime import datetime
from functools import partial

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_same_rows, defined, stored, written_plans
from wattloom.cli import discover_jobs, main
from wattloom.errors import SchemaError
from wattloom.feeds import REALTIME_PRICES
from wattloom.plans import stages
from wattloom.plans.audits import price_quantiles_approx
from wattloom.plans.consolidation import consolidate_day_ahead_prices
from wattloom.plans.lines import read_feed, build_wide_table
from wattloom.plans.training import TrainingSet
from wattloom.plans.weather import clean_weather
from wattloom.settings import DEFAULTS
from wattloom.sources.csv_export import (
    read_flat_csv,
    read_two_header_csv,
    write_flat_csv,
    write_two_header_csv,
)


def test_consolidation_writes_table_quarantine_report_and_csv(
    spark, built_dir, tmp_path
):
    for _ in range(2):
        with written_plans() as plans:
            consolidate_day_ahead_prices(spark, built_dir, str(tmp_path))
    assert "".join(plans).count("/day_ahead_prices.parquet") == 2
    expected = defined("consolidate_day_ahead_prices", built_dir)
    assert_same_rows(stored(spark, tmp_path / "consolidate_day_ahead_prices"), expected)
    rejected = defined("rejected_feed_lines", built_dir).filter(
        pc.field("feed") == "day_ahead_prices"
    )
    assert_same_rows(
        stored(spark, tmp_path / "quarantine/day_ahead_prices"),
        rejected.drop_columns("feed"),
    )
    mismatched_totals = defined("congestion_spelling_check", built_dir).filter(
        ~pc.field("totals_ok")
    )
    assert_same_rows(
        stored(spark, tmp_path / "reports/congestion_totals"), mismatched_totals
    )

    (file,) = tmp_path.glob("csv/consolidate_day_ahead_prices/*2-whole-*/-3.csv")
    measures, zones, time_header, first_row, *other_rows = csv.reader(
        file.read_text().splitlines()
    )
    assert measures[:2] == ["", "LBMP ($/MWHr)"] and zones[:4] == [
        "Name",
        "CTY",
        "LAKEVL",
        "UPLAND",
    ]
    assert time_header == ["Time Stamp"] + [""] * 9 and re.fullmatch(
        r"2016-11-05 [0-9:.]+-04:00", first_row[0]
    )
    assert 1 + len(other_rows) == expected.filter(pc.field("market_id") == -3).num_rows


def test_clean_weather_exports_standard_time_and_reports_outages(
    spark, built_dir, tmp_path
):
    clean_weather(spark, built_dir, str(tmp_path))
    expected_outages = defined("weather_series_screen", built_dir).drop_columns(
        "on_grid"
    )
    assert {15, 16} <= set(expected_outages["longest_run"].to_pylist())
    assert_same_rows(
        stored(spark, tmp_path / "reports/weather_outages"), expected_outages
    )
    (file,) = tmp_path.glob("csv/clean_weather/*/-3.csv")
    header, *rows = csv.reader(file.read_text().splitlines())
    assert header[:2] == ["Time Stamp", "HourlyDryBulbTemperature_A"]
    assert rows == sorted(rows) and all(row[0].endswith("-05:00") for row in rows)


def minutes(spark, num_rows: int):
    """Return one row per minute, with the first ten in market 1 and the rest in market 0."""
    return spark.range(num_rows).selectExpr(
        "bigint(id < 10) AS market_id",
        "timestamp_ntz'2017-01-01' + INTERVAL 1 MINUTE * id AS ts",
        "double(id) AS v",
    )


def test_csv_export_writes_one_sorted_file_per_market_despite_skew(spark, tmp_path):
    write_two_header_csv(
        minutes(spark, 1_050_000), str(tmp_path), {"v": ("Load", "CTY")}, "ts"
    )
    files = {file.name: file.read_text().splitlines() for file in tmp_path.iterdir()}
    assert {name: len(lines) - 3 for name, lines in files.items()} == {
        "0.csv": 1_049_990,
        "1.csv": 10,
    }
    assert all(
        lines == [",Load", "Name,CTY", "Time Stamp,", *sorted(lines[3:])]
        for lines in files.values()
    )


def test_csv_round_trips_across_input_splits(spark, tmp_path):
    df = minutes(spark, 3000)
    write_two_header_csv(df, str(tmp_path / "two"), {"v": ("Load, net", "CTY")}, "ts")
    long_df = read_two_header_csv(spark, str(tmp_path / "two")).where(
        "measure = 'Load, net' AND zone = 'CTY'"
    )
    assert_same_rows(long_df.selectExpr("market_id", "ts", "value AS v"), df)

    write_flat_csv(df, str(tmp_path / "flat"), {"v": "V"}, "ts")
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "9k")
    flat_df = read_flat_csv(
        small_split_session, str(tmp_path / "flat"), {"v": "V"}, with_places=True
    )
    assert flat_df.where("market_id = 0 AND position = v - 10").count() == 2990


def test_read_flat_csv_resolves_columns_from_each_file_header(spark, tmp_path):
    (tmp_path / "1.csv").write_text("time,A,B\n2016-11-06 01:00:00-05:00,1,2\n")
    (tmp_path / "2.csv").write_text(
        '\ufeff,note,"B",a\r\n"2016-11-06 01:00:00-04:00","x, y","3",4\r\n',
        encoding="utf-8",
    )
    rows = read_flat_csv(spark, str(tmp_path), {"a": "A", "b": "B"}).collect()
    assert sorted(rows) == [
        (1, datetime(2016, 11, 6, 6), 1, 2),
        (2, datetime(2016, 11, 6, 5), None, 3),
    ]


@pytest.mark.parametrize(
    ("job", "rows"),
    [
        ("offset_csv_exchange", 0),
        ("fit_scalers", 105),
        ("feature_selection", 34),
        ("stream_hourly_load", 0),
    ],
)
def test_empty_inputs_return_empty_or_unfitted_results(spark, empty_dir, job, rows):
    assert discover_jobs()[job](spark, empty_dir).count() == rows


def test_stage_reruns_when_another_job_overwrites_its_input(spark, tmp_path):
    workspace = stages.Workspace(spark, str(tmp_path), DEFAULTS)
    for num_rows in (1, 2):
        source = workspace.table("source").replace(spark.range(num_rows))
        for _ in range(2):
            workspace.ensure(
                "copy",
                workspace.versions("source"),
                partial(workspace.table("copy").replace, source, ()),
            )
        assert (
            workspace.table("copy").read().count()
            == workspace.table("copy").latest().version
            == num_rows
        )


def test_stages_validate_input_schemas_before_writing(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "weather_reports.parquet"))
    with pytest.raises(SchemaError):
        stages.run_all_stages(
            spark, str(tmp_path), str(tmp_path / "out"), stages=["clean_weather"]
        )
    assert not (tmp_path / "out").exists()


def test_cli_runs_job_with_settings_file(spark, built_dir, tmp_path, capsys):
    (tmp_path / "study.toml").write_text('zones = ["UPLAND"]\ntarget_zone = "UPLAND"\n')
    path_args = ["--input", built_dir, "--output", str(tmp_path)]
    main(
        [
            "run",
            "consolidate_realtime_load",
            *path_args,
            "--settings",
            str(tmp_path / "study.toml"),
        ]
    )
    assert stored(spark, tmp_path / "results/consolidate_realtime_load").columns == [
        "market_id",
        "ts",
        "load_upland",
    ]
    main(["list"])
    assert "feature_table: Align prices" in capsys.readouterr().out


def test_external_readers_see_no_duplicates_after_second_export(spark, tmp_path):
    for num_rows in (30, 20):
        df = minutes(spark, num_rows).selectExpr("*", "'train' AS split", "v AS label")
        TrainingSet.from_rows(df, ["v"]).export(str(tmp_path))
    path = str(tmp_path / "training_sets")
    assert spark.read.parquet(path).count() == pq.read_table(path).num_rows == 3 * 20
    (previous_export,) = (tmp_path / "training_sets.history").iterdir()
    assert pq.read_table(previous_export).num_rows == 3 * 30


def test_feed_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    prices = read_feed(spark, tiny_dir, REALTIME_PRICES, DEFAULTS)
    build_wide_table(prices, REALTIME_PRICES, DEFAULTS, ["lbmp_cty"]).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(time_stamp,2016-11-06T01:00)" in plan
    assert not re.search(r"ReadSchema: .*(ptid|losses)", plan)


def assert_close_in_rank(values: np.ndarray, quantile: float, estimate: float) -> None:
    assert (values < estimate).sum() <= (quantile + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - 0.001) * len(values) - 1


def test_approximate_price_quantiles(spark, awkward_dir):
    ticks = (
        read_feed(spark, awkward_dir, REALTIME_PRICES, DEFAULTS).toArrow().to_pandas()
    )
    ticks = ticks[np.isfinite(ticks.lbmp)]
    groups = ticks.groupby(
        [
            "market_id",
            ticks.name.str.replace("[ .]", "", regex=True),
            ticks.time_stamp.dt.strftime("%Y-%m"),
        ]
    )
    rows = price_quantiles_approx(spark, awkward_dir).collect()
    assert len(rows) == groups.ngroups
    for row in rows:
        prices = groups.get_group(row[:3]).lbmp.to_numpy()
        assert (row.n, row.minimum, row.maximum) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for quantile, estimate in {0.01: row.p01, 0.5: row.p50, 0.99: row.p99}.items():
            assert_close_in_rank(prices, quantile, estimate)
