import csv
from datetime import UTC, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest

from tests.compare import column
from wattloom.feeds import all_features
from wattloom.functions.csv import parse_header
from wattloom.functions.names import (
    feature_name,
    feature_name_sql,
    month_key,
    normalize_zone,
)
from wattloom.functions.numbers import (
    floor_div,
    parse_decimal,
    parse_integer,
    sum_header_variants,
)
from wattloom.functions.sql import assign, literal
from wattloom.functions.times import (
    TimeZoneConverter,
    floor_time,
    format_with_offset,
    in_years,
    parse_wall_time,
    parse_with_offset,
)
from wattloom.settings import DEFAULTS, Settings


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(sql: str, values: list, data_type: str = "string") -> list:
        df = spark.createDataFrame(list(enumerate(values)), f"i int, x {data_type}")
        return column(assign(df, result=sql), "result", "i")

    return evaluate_expr


def test_parse_decimal_accepts_only_finite_ascii_decimals(evaluate):
    valid = {"45": 45, " 41 ": 41, "+7": 7, "-3.5": -3.5, "9e0": 9, ".5": 0.5, "5.": 5}
    invalid = [
        "45s",
        "12d",
        "3f",
        "4,5",
        "*",
        "",
        "NaN",
        "Infinity",
        "0x1A",
        "1e999",
        "４５",
        "4\n",
        "\t4",
        None,
    ]
    assert evaluate(parse_decimal("x"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_integer_rejects_overflow_and_decimals(evaluate):
    parsed = evaluate(parse_integer("x"), ["4000000070", "-3", "1.0", "9" * 20, "n/a"])
    assert parsed == [4000000070, -3, None, None, None]


def test_sum_header_variants_treats_missing_as_zero(evaluate):
    pairs = [[2.0, None], [None, 3.0], [None, float("nan")], [2.0, 3.0]]
    assert evaluate(sum_header_variants("x[0]", "x[1]"), pairs, "array<double>") == [
        2,
        3,
        0,
        5,
    ]


def test_floor_handles_negative_values_and_pre_epoch_timestamps(evaluate):
    assert evaluate(floor_div("x", 5), [-6, -5, -1, 0, 9], "bigint") == [
        -2,
        -1,
        -1,
        0,
        1,
    ]
    floored = evaluate(
        floor_time("x", timedelta(minutes=5)),
        [datetime(1969, 12, 31, 23, 59)],
        "timestamp_ntz",
    )
    assert floored == [datetime(1969, 12, 31, 23, 55)]


def test_name_and_literal_formatting(evaluate):
    assert evaluate(normalize_zone("x"), ["C. T. Y.", " Upland", "A\u00a0B"]) == [
        "CTY",
        "Upland",
        "A\u00a0B",
    ]
    assert feature_name("realtime_", "LBMP ($/MWHr)", "CTY") == "realtime_lbmp__cty"
    assert evaluate(feature_name_sql("", "x", "'A'"), ["HourlyWindSpeed"]) == [
        "windspeed_a"
    ]
    assert evaluate(month_key("2016", "x"), [3, 12], "int") == ["20160301", "20161201"]
    assert evaluate(literal("it's a \\ test"), [""]) == ["it's a \\ test"]


def test_feature_names_are_derived_from_settings():
    assert len(all_features(DEFAULTS)) == 34
    assert all_features(
        Settings(
            zones=("WEST",), target_zone="WEST", stations=("K",), market_total="ALL"
        )
    ) == [
        "forecast_lbmp__west",
        "forecast_marginal_cost_losses__west",
        "forecast_marginal_cost_congestion__west",
        "realtime_lbmp__west",
        "realtime_marginal_cost_losses__west",
        "realtime_marginal_cost_congestion__west",
        "forecast_load_west",
        "forecast_load_all",
        "realtime_load_west",
        "drybulbtemperature_k",
        "relativehumidity_k",
        "windspeed_k",
    ]


def test_parse_wall_time_accepts_three_formats_even_in_dst_gap(evaluate):
    valid = ["03/13/2016 02:30", "03/13/2016 02:30:00", "2016-03-13T02:30:00"]
    invalid = [
        "02/30/2016 00:00",
        "01/01/2016 24:00",
        "01/01/2016 00:00:60",
        "1/1/2016 00:00",
        "2016-01-01",
        "Time Stamp",
    ]
    assert evaluate(parse_wall_time("x"), valid + invalid) == [
        datetime(2016, 3, 13, 2, 30)
    ] * 3 + [None] * len(invalid)


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Europe/Berlin", "Australia/Adelaide", "Asia/Kolkata"]
)
def test_time_zone_converter_matches_zoneinfo_inside_and_outside_configured_years(
    evaluate, zone
):
    utc_times = [
        datetime(2016, 9, 1) + timedelta(minutes=30 * i) for i in range(30_000)
    ]
    local_times = [
        ts.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)) for ts in utc_times
    ]
    wall_times = [time.replace(tzinfo=None) for time in local_times]
    converter = TimeZoneConverter(zone, range(2017, 2018))
    format_expr = format_with_offset("x", converter.to_local("x"))
    results = evaluate(
        f"struct({format_expr}, {parse_with_offset(format_expr)})",
        utc_times,
        "timestamp_ntz",
    )
    assert results == list(zip(map(str, local_times), utc_times))
    earliest_utc_times = [
        time.replace(fold=0).astimezone(UTC).replace(tzinfo=None)
        for time in local_times
    ]
    assert (
        evaluate(converter.to_utc("x"), wall_times, "timestamp_ntz")
        == earliest_utc_times
    )


def test_year_boundaries_use_given_time_zone(evaluate):
    times = [
        datetime(2018, 12, 31, 23, 55),
        datetime(2019, 1, 1),
        datetime(2019, 1, 1, 5),
    ]
    assert evaluate(in_years("x", DEFAULTS.years, "UTC"), times, "timestamp_ntz") == [
        True,
        False,
        False,
    ]
    assert evaluate(
        in_years("x", DEFAULTS.years, "America/New_York"), times, "timestamp_ntz"
    ) == [True, True, False]


def test_parse_header_matches_csv_module(evaluate):
    lines = [
        "a,b",
        ",,",
        '"a,b",c',
        '"say ""hi""",',
        '"",x',
        'a"b,c',
        '"é",' + '"' + 'x"", ' * 5000 + '"',
    ]
    assert evaluate(parse_header("x"), [*lines, '\ufeff"a",b']) == [
        *csv.reader(lines),
        ["a", "b"],
    ]
