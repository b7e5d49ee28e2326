"""Job tests on small synthetic inputs with hand-calculated expected results."""

from datetime import datetime, timedelta
from math import nan

import pytest

from tests.sample_data import write_lines
from wattloom.plans.audits import clock_label_audit
from wattloom.plans.baselines import monthly_backtest
from wattloom.plans.features import feature_table
from wattloom.plans.loads import load_forecast_error_by_lead
from wattloom.plans.prices import price_spike_episodes
from wattloom.plans.profiles import missing_step_ranges
from wattloom.plans.weather import weather_previous_day_fill
from wattloom.settings import Settings


@pytest.fixture
def tables(tmp_path, tiny_dir):
    return lambda **rows_by_table: write_lines(tmp_path, tiny_dir, rows_by_table)


def wall(minutes: float) -> datetime:
    return datetime(2017, 1, 10) + timedelta(minutes=minutes)


def utc(minutes: float) -> datetime:
    return wall(minutes + 300)


def test_missing_step_ranges_treat_null_prices_as_present_and_ignore_off_grid_ticks(
    spark, tables
):
    ticks = [
        {"time_stamp": wall(minute), "lbmp": price}
        for minute, price in ((0, 1), (7, 1), (20, None), (25, 1), (33, 1))
    ]
    ranges = missing_step_ranges(spark, tables(realtime_prices=ticks))
    assert sorted(ranges.collect()) == [
        (1, utc(5), utc(15), 3, 1),
        (1, utc(30), utc(30), 1, 1),
    ]


def test_time_zone_labels_are_validated_against_inferred_offsets(spark, tables):
    ambiguous_time = datetime(2017, 11, 5, 1, 30)
    rows = [
        (wall(0), "CTY", " est "),
        (wall(5), "CTY", "EDT"),
        (wall(10), "CTY", None),
        (ambiguous_time, "CTY", "EDT"),
        (ambiguous_time, "CTY", "EST"),
        (ambiguous_time, "UPLAND", "EST"),
        (datetime(2017, 3, 12, 2, 30), "CTY", "EDT"),
        (None, "CTY", "EST"),
    ]
    loads = [dict(zip(("time_stamp", "name", "time_zone"), row)) for row in rows]
    assert clock_label_audit(spark, tables(realtime_loads=loads)).collect() == [
        (1, 8, 3, 1, 1, 3, 1)
    ]


def test_previous_day_fill_requires_sixteen_consecutive_missing_readings(spark, tables):
    reports = [
        {
            "file_path": "ZoneA.csv",
            "time_stamp": wall(720 * half_day),
            "drybulbtemperature": "40",
            "relativehumidity": "50" if half_day < 2 else "*",
            "windspeed": "7" if half_day < 1 else None,
        }
        for half_day in range(17)
    ]
    sources = {0: (utc(0), 7.0), 1: (None, None)}
    expected = [
        (1, "ZoneA.csv", "windspeed", utc(720 * half_day), *sources[half_day % 2])
        for half_day in range(1, 17)
    ]
    assert (
        sorted(
            weather_previous_day_fill(spark, tables(weather_reports=reports)).collect()
        )
        == expected
    )


def test_each_forecast_issue_is_scored_against_hourly_mean_load(spark, tables):
    issues = (
        ("20170108", 0, 90),
        ("20170108", 60, 230),
        ("20170110", 0, 0),
        ("20170110", 0, 104),
        ("20170231", 0, 1),
    )
    forecasts = [
        {"file_path": f"20170101/{day}isolf.csv", "time_stamp": wall(m), "cty": load}
        for day, m, load in issues
    ]
    loads = [
        {"time_stamp": wall(m), "load_mw": load}
        for m, load in ((0, 80), (30, nan), (59, 120), (60, 200))
    ]
    errors = load_forecast_error_by_lead(
        spark, tables(load_forecasts=forecasts, realtime_loads=loads)
    )
    assert sorted(errors.collect()) == [
        (1, "CTY", 0, 1, 4, 4, 16),
        (1, "CTY", 2, 2, 10, 20, 500),
    ]


def test_monthly_backtest_fits_on_expanding_window(spark, tables):
    # One supervised row per market: (date, day-ahead price, previous day's price, label).
    rows = [
        (datetime(2017, 6, 2), 1, 0, 2),
        (datetime(2017, 7, 2), 0, 1, 3),
        (datetime(2018, 1, 9), 1, 0, 6),
        (datetime(2018, 2, 9), 1, 1, 10),
    ]
    day_ahead, realtime = [], []
    for market, (day, day_ahead_price, previous_day_price, label) in enumerate(rows):
        for time, price in (
            (day - timedelta(days=1), previous_day_price),
            (day, label),
        ):
            day_ahead.append(
                {"market_id": market, "time_stamp": time, "lbmp": day_ahead_price}
            )
            realtime.append({"market_id": market, "time_stamp": time, "lbmp": price})
    months = monthly_backtest(
        spark, tables(day_ahead_prices=day_ahead, realtime_prices=realtime)
    )
    assert sorted(months.collect()) == [
        ("2018-01", 2, 1, 2, 3, 4, 16),
        ("2018-02", 3, 1, 4, 3, 3, 9),
    ]


def test_spike_episode_ends_only_on_tick_within_threshold(spark, tables):
    prices = {-5: 900, 0: 70, 5: None, 9000: 90, 9005: 90, 9010: 60, 9015: 110}
    ticks = [
        {"time_stamp": wall(minute), "lbmp": price} for minute, price in prices.items()
    ]
    episodes = price_spike_episodes(
        spark,
        tables(
            day_ahead_prices=[{"time_stamp": wall(0), "lbmp": 10}],
            realtime_prices=ticks,
        ),
    )
    assert sorted(episodes.collect()) == [
        (
            1,
            "CTY",
            utc(0),
            utc(9005),
            utc(9010),
            3,
            utc(9000),
            90,
            80,
            220 / 3,
            16400 / 28900,
        ),
        (
            1,
            "CTY",
            utc(9015),
            utc(9015),
            None,
            1,
            utc(9015),
            110,
            100,
            100,
            10000 / 28900,
        ),
    ]


def test_feature_table_supports_zone_with_only_prices(spark, tables):
    prices = [{"time_stamp": wall(0), "name": "BORDER", "lbmp": 12}]
    (row,) = feature_table(
        spark,
        tables(day_ahead_prices=prices),
        settings=Settings(zones=("CTY", "BORDER")),
    ).collect()
    assert (
        row.forecast_lbmp__border,
        row.forecast_load_border,
        row.realtime_load_border,
    ) == (12, None, None)
