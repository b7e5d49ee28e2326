"""Tests for order-dependent operators: worked examples and random series compared to pandas at several chunk sizes."""

from datetime import datetime, timedelta
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, column
from wattloom.functions.times import TimeZoneConverter
from wattloom.operators.asof import join_as_of
from wattloom.operators.clock import localize
from wattloom.operators.fill import (
    backward,
    fill,
    forward,
    linear,
    linear_to_edges,
    resample,
    unfilled,
)
from wattloom.operators.grid import Track, sample_on_grid
from wattloom.operators.quality import profile_null_runs
from wattloom.operators.series import lag_rows, row_axis, time_axis, with_position

START = datetime(1969, 12, 31, 20)
STEP = timedelta(minutes=5)
PANDAS_FILL_FUNCTIONS = {
    forward: lambda frame: frame.ffill(),
    backward: lambda frame: frame.bfill(),
    linear: lambda frame: frame.interpolate("time"),
    linear_to_edges: lambda frame: frame.interpolate("time").bfill(),
    unfilled: lambda frame: frame,
}


def series(spark, values_by_minute: dict):
    rows = [
        (1, START + timedelta(minutes=m), None if v is None else float(v))
        for m, v in values_by_minute.items()
    ]
    return spark.createDataFrame(rows, "key int, ts timestamp_ntz, v double")


@pytest.fixture(scope="module")
def frames() -> dict[int, pd.DataFrame]:
    """Irregular time series with a dense, a sparse and an all-null column."""
    rng, frames = np.random.default_rng(5), {}
    for key, size in enumerate([1, 2, 40, 300]):
        times = START + pd.to_timedelta(
            np.sort(rng.choice(900, size, replace=False)), "min"
        )
        values = np.where(
            rng.random((size, 3)) < [0.8, 0.05, 0], rng.normal(size=(size, 3)), np.nan
        )
        frames[key] = pd.DataFrame(
            values, times.rename("ts"), ["dense", "spar.se", "empty"]
        )
    return frames


def frames_to_arrow(frames: dict[int, pd.DataFrame]) -> pa.Table:
    combined = (
        pd.concat(frames, names=["key", "ts"])
        .reset_index()
        .astype({"ts": "datetime64[us]"})
    )
    return pa.Table.from_pandas(combined, preserve_index=False)


@pytest.fixture(scope="module")
def rows(spark, frames):
    schema = (
        "key bigint, ts timestamp_ntz, dense double, `spar.se` double, empty double"
    )
    return spark.createDataFrame(frames_to_arrow(frames), schema).repartition(5)


def test_forward_fill_backward_fill_and_interpolation_by_time_and_position(spark):
    with_nulls = series(spark, {0: None, 5: 10, 10: None, 25: 50, 30: None})
    assert column(fill(with_nulls, ["key"], ["v"], linear), "v", "ts") == [
        None,
        10,
        20,
        50,
        50,
    ]
    assert column(fill(with_nulls, ["key"], ["v"], forward), "v", "ts") == [
        None,
        10,
        10,
        50,
        50,
    ]
    assert column(fill(with_nulls, ["key"], ["v"], backward), "v", "ts") == [
        10,
        10,
        50,
        50,
        None,
    ]
    by_position = fill(
        with_position(with_nulls, ["key"]), ["key"], ["v"], linear, row_axis("position")
    )
    assert column(by_position, "v", "ts") == [None, 10, 30, 50, 50]


@pytest.mark.parametrize("minutes", [7, 5000])
@pytest.mark.parametrize("rule", [forward, backward, linear, linear_to_edges])
def test_fill_matches_pandas(rows, frames, rule, minutes):
    filled = fill(
        rows,
        ["key"],
        rows.columns[2:],
        rule,
        time_axis(chunk=timedelta(minutes=minutes)),
    )
    assert_same_rows(
        filled,
        frames_to_arrow(
            {key: PANDAS_FILL_FUNCTIONS[rule](frame) for key, frame in frames.items()}
        ),
    )


@pytest.mark.parametrize("use_off_grid", [False, True])
@pytest.mark.parametrize("rule", PANDAS_FILL_FUNCTIONS)
def test_resample_matches_pandas(rows, frames, rule, use_off_grid):
    expected = {}
    for key, frame in frames.items():
        grid = pd.date_range(frame.index[0].floor(STEP), frame.index[-1], freq=STEP)
        expected[key] = PANDAS_FILL_FUNCTIONS[rule](
            frame.reindex(grid.union(frame.index) if use_off_grid else grid)
        ).loc[grid]
    grid = resample(
        rows,
        ["key"],
        rows.columns[2:],
        STEP,
        rule,
        use_off_grid=use_off_grid,
        chunk=timedelta(minutes=33),
    )
    assert_same_rows(grid, frames_to_arrow(expected))


def test_upsampling_ends_at_last_input_and_fills_long_gaps(spark):
    forward_filled = resample(
        series(spark, {0: 10, 60: 20}), ["key"], ["v"], STEP, forward
    )
    assert column(forward_filled, "v", "ts") == [10] * 12 + [20]
    interpolated = resample(
        series(spark, {0: 0, 50_000: 10_000}), ["key"], ["v"], STEP, linear
    )
    assert column(interpolated, "v", "ts") == pytest.approx(range(10_001))


@pytest.mark.parametrize("chunk_steps", [1, 3, 100])
def test_sample_on_grid_applies_per_track_method(spark, chunk_steps):
    points = series(spark, {5: 10, 22: 44})
    track_options = {
        "exact": ("exact", False, False),
        "forward": ("forward", False, False),
        "held": ("forward", False, True),
        "linear": ("linear", False, False),
        "level": ("linear", True, True),
    }
    spans = spark.createDataFrame(
        [(key, START, START + 6 * STEP) for key in (1, 2)],
        "key int, span_start timestamp_ntz, span_end timestamp_ntz",
    )
    tracks = [
        Track(points.withColumnRenamed("v", name), *options)
        for name, options in track_options.items()
    ]
    grid = (
        sample_on_grid(spans, tracks, ["key"], STEP, chunk_steps)
        .orderBy("key", "ts")
        .toArrow()
        .to_pydict()
    )
    assert grid["exact"][:7] == [None, 10, None, None, None, None, None]
    assert grid["forward"][:7] == [None, 10, 10, 10, 10, None, None]
    assert grid["held"][:7] == [None, 10, 10, 10, 10, 44, 44]
    assert grid["linear"][:7] == pytest.approx([None, 10, 20, 30, 40, None, None])
    assert grid["level"] == pytest.approx([10, 10, 20, 30, 40, 44, 44] + [None] * 7)


def test_positions_match_pandas(rows, frames):
    expected = {
        key: frame.assign(position=range(len(frame))) for key, frame in frames.items()
    }
    assert_same_rows(
        with_position(rows, ["key"], time_axis(chunk=timedelta(minutes=11))),
        frames_to_arrow(expected),
    )


@pytest.mark.parametrize("minutes", [1, 11, 2000])
def test_null_runs_match_pandas_across_chunks(rows, frames, minutes):
    profile = profile_null_runs(
        rows, ["key"], rows.columns[2:], time_axis(chunk=timedelta(minutes=minutes))
    ).collect()
    assert len(profile) == 3 * len(frames)
    for row in profile:
        missing = frames[row.key][row.series].isna()
        micros = missing.index.as_unit("us").asi8.tolist()
        runs = [
            [ts for ts, _ in run]
            for is_null, run in groupby(zip(micros, missing), lambda x: x[1])
            if is_null
        ]
        longest = max(runs, key=len, default=[])
        assert (row.row_count, row.nulls, row.runs) == (
            len(missing),
            missing.sum(),
            len(runs),
        )
        assert row.longest_run == len(longest)
        assert (row.first_at, row.last_at) == (
            min(longest, default=None),
            max(longest, default=None),
        )


@pytest.mark.parametrize("lag", [2, 288])
def test_lag_crosses_chunk_boundaries(spark, lag):
    df = spark.range(-3000, 9000).selectExpr("1 AS key", "id", "double(id) AS v")
    lagged = lag_rows(df, ["key"], ["v"], lag, "id")
    assert_same_rows(
        lagged,
        df.where(f"id >= {lag - 3000}").selectExpr("key", "id", f"v - {lag} AS v"),
    )


def test_fill_distributes_single_series_with_long_gap_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ticks = session.range(60_000).selectExpr(
        "1 AS key",
        "timestamp_ntz'2017-01-01' + INTERVAL 1 MINUTE * id AS ts",
        "id",
        "if(id BETWEEN 100 AND 50000, NULL, double(id)) AS v",
    )
    filled = (
        fill(ticks, ["key"], ["v"], linear)
        .selectExpr("id", "v", "spark_partition_id() AS task")
        .toPandas()
    )
    np.testing.assert_allclose(filled.v, filled.id)
    assert filled.task.value_counts(normalize=True).max() < 0.5


def test_as_of_join_allows_exact_matches_and_skips_nulls_with_unbounded_lookback(spark):
    ticks = series(spark, dict.fromkeys([0, 10, 25, 99_999])).drop("v")
    joined = join_as_of(ticks, series(spark, {10: 1, 20: None, 30: 3}), ["key"], "v")
    assert column(joined, "v", "ts") == [None, 1, 1, 3]
    assert column(joined, "v_ts", "ts")[2] == START + timedelta(minutes=10)


@pytest.mark.parametrize("years", [range(2016, 2017), range(2030, 2031)])
def test_localize_resolves_ambiguous_dst_times_by_line_order(spark, years):
    cases = {
        "hourly": (
            ["00:00", "01:00", "01:00", "02:00"],
            ["04:00", "05:00", "06:00", "07:00"],
        ),
        "steps": (
            ["01:50", "01:55", "01:00", "01:05"],
            ["05:50", "05:55", "06:00", "06:05"],
        ),
        "lone": (["01:00", "02:00"], ["unresolved", "07:00"]),
        "thrice": (["01:00", "01:00", "01:00"], ["unresolved"] * 3),
    }
    records = [
        (key, i, datetime.fromisoformat(f"2016-11-06 {local_time}"), expected)
        for key, case in cases.items()
        for i, (local_time, expected) in enumerate(zip(*case))
    ]
    records += [
        ("spring", 0, datetime(2016, 3, 13, 2, 30), "nonexistent"),
        ("spring", 1, None, "no_time"),
    ]
    df = spark.createDataFrame(
        records[::-1], "key string, line int, time_stamp timestamp_ntz, outcome string"
    )
    results = localize(
        df, ["key"], ["line"], TimeZoneConverter("America/New_York", years)
    ).collect()
    assert len(results) == len(records)
    for row in results:
        assert (f"{row.ts:%H:%M}" if row.ts else row.status) == row.outcome
