"""Synthetic input tables for tests, with far more data quality issues than real feeds."""

from __future__ import annotations

import math
import random
from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattloom.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
ZONE_NAMES = ["C.T.Y.", "LAKE VL", "UPLAND"]
EDGE_CASE_ZONE_NAMES = ["C. T. Y.", " UPLAND", "Upland", "LAKE\u00a0VL", "", None]
EDGE_CASE_READINGS = [
    " 41 ",
    "+7",
    "9e0",
    ".5",
    "5.",
    "45s",
    "12d",
    "4,5",
    "NaN",
    "Infinity",
    "1e999",
    "４５",
    "",
    None,
]
DST_FALL_BACK_HOURS = {
    datetime(2012, 11, 4, 1),
    datetime(2016, 11, 6, 1),
    datetime(2018, 11, 4, 1),
}

# (start date, days). Covers both DST transitions, both study boundaries, the split date and a year far out of range.
PERIODS = [
    (datetime(2016, 11, 5), 3),
    (datetime(2018, 11, 3), 2),
    (datetime(2017, 3, 11), 3),
    (datetime(2015, 12, 30), 4),
    (datetime(2018, 12, 30), 3),
    (datetime(2017, 12, 29), 5),
    (datetime(2012, 11, 3), 2),
]


def _wall_times(start: datetime, end: datetime, minutes: int) -> Iterator[datetime]:
    """Yield local timestamps, repeating the DST fall-back hour and including the nonexistent spring-forward hour."""
    hour = start
    while hour < end:
        for _ in range(2 if hour in DST_FALL_BACK_HOURS else 1):
            yield from (
                hour + timedelta(minutes=minute) for minute in range(0, 60, minutes)
            )
        hour += timedelta(hours=1)


class _MarketDataGenerator:
    def __init__(self, market_id: int, start: datetime, days: int):
        self.id = market_id
        self.start = start
        self.end = start + timedelta(days=days)
        self.random = random.Random(market_id)
        self.line_numbers = Counter()

    def sometimes(self, default, anomalies: list, rate: float = 0.03):
        return self.random.choice(anomalies) if self.random.random() < rate else default

    def times(self, minutes: int, may_shift: bool = True) -> Iterator[datetime]:
        """Yield timestamps with gaps, duplicates, jitter and an outage, possibly shifted outside the market period."""
        shift = timedelta(
            hours=(
                self.sometimes(0, [-200, -30, -7, 7, 30, 200], 0.4) if may_shift else 0
            )
        )
        outage_start = self.start + timedelta(hours=self.random.randrange(72))
        outage_end = outage_start + timedelta(hours=self.random.choice([0, 1, 5, 55]))
        drop_rate = self.random.choice([0, 0.05, 0.7])
        duplicate_rate = self.random.choice([0, 0, 0.05])
        for time in _wall_times(self.start + shift, self.end + shift, minutes):
            if (
                self.random.random() >= drop_rate
                and not outage_start <= time < outage_end
            ):
                jittered_time = time + timedelta(
                    seconds=self.sometimes(0, [1, 97, 299.5], 0.15)
                )
                yield from [jittered_time] * self.sometimes(1, [2, 3], duplicate_rate)

    def measure(self, mean: float):
        """Return a function that samples a value for a timestamp. Some measures start late or are always null."""
        available_from = self.start + timedelta(
            hours=self.sometimes(-999, [3, 30, 47, 80, 999], 0.25)
        )

        def sample(time: datetime) -> float | None:
            value = self.sometimes(
                round(self.random.gauss(mean, mean / 4), 2),
                [None, NAN, INF, -INF, 0.0],
                0.15,
            )
            return value if time >= available_from else None

        return sample

    def line(self, file_path: str, time: datetime, **fields) -> dict:
        self.line_numbers[file_path] += self.sometimes(1, [2, 5000])
        lineage = {
            "market_id": self.id,
            "file_path": file_path,
            "line_no": self.line_numbers[file_path],
        }
        return {**lineage, "time_stamp": self.sometimes(time, [None], 0.005), **fields}

    def file(self, feed: str, day: datetime) -> str:
        day = self.sometimes(day, [day + timedelta(days=1)], 0.01)
        return f"{day:%Y%m01/%Y%m%d}{feed}{self.sometimes('', ['_v2'], 0.04)}.csv"

    def zonal(self, feed: str, minutes: int, **means: float) -> Iterator[dict]:
        samplers = {
            name: {column: self.measure(mean) for column, mean in means.items()}
            for name in ZONE_NAMES
        }
        for time in self.times(minutes, may_shift=feed != "damlbmp_zone"):
            for name in self.sometimes(
                ZONE_NAMES, [ZONE_NAMES[:1], ZONE_NAMES[1:]], 0.1
            ):
                yield self.line(
                    self.file(feed, time),
                    time,
                    name=self.sometimes(name, EDGE_CASE_ZONE_NAMES),
                    time_zone=self.sometimes(
                        "EST", ["EDT", " edt ", "eſt", "", None], 0.1
                    ),
                    **{
                        column: sample(time)
                        for column, sample in samplers[name].items()
                    },
                )

    def forecasts(self) -> Iterator[dict]:
        samplers = {
            column: self.measure(900) for column in ("cty", "lakevl", "upland", "total")
        }
        times = list(self.times(60))
        for lead_days in (2, 0, -1):
            for time in times:
                file_path = self.sometimes(
                    self.file("isolf", time - timedelta(days=lead_days)),
                    ["20170201/20170231isolf.csv", "x"],
                )
                yield self.line(
                    file_path,
                    time,
                    **{column: sample(time) for column, sample in samplers.items()},
                )

    def weather(self) -> Iterator[dict]:
        times = list(self.times(30))
        for file in (
            "ZoneA.csv",
            "ZoneB.csv",
            self.sometimes("ZoneC.csv", ["ZoneD.csv"], 0.3),
        ):
            delay = timedelta(minutes=self.random.choice([0, 0, 10, 51]))
            wind_gap = range(20, 20 + self.random.choice([0, 14, 15, 16, 70]))
            for i, time in enumerate(times):
                temperature, humidity, wind = (
                    self.sometimes(
                        str(self.random.randrange(99)), EDGE_CASE_READINGS, 0.1
                    )
                    for _ in "thw"
                )
                readings = {
                    "drybulbtemperature": temperature,
                    "relativehumidity": humidity,
                    "windspeed": wind,
                }
                yield self.line(
                    file,
                    time + delay,
                    **{**readings, **({"windspeed": None} if i in wind_gap else {})},
                )


def _generate_market_rows() -> dict[str, list[dict]]:
    rows = {table: [] for table in SCHEMAS}
    for i, (start, days) in enumerate(PERIODS * 3):
        generator = _MarketDataGenerator(i - 3 if i < 6 else 2**40 + i, start, days)
        mean_prices = {"lbmp": 40, "losses": 2, "congestion": 5}
        rows["day_ahead_prices"] += generator.zonal(
            "damlbmp_zone", 60, **mean_prices, congestion_cut=5
        )
        rows["realtime_prices"] += generator.zonal("realtime_zone", 5, **mean_prices)
        rows["realtime_loads"] += generator.zonal("pal", 5, load_mw=900)
        rows["load_forecasts"] += generator.forecasts()
        rows["weather_reports"] += generator.weather()
    return rows


def _generate_model_run_rows() -> dict[str, list[dict]]:
    scaler = {"shift": 30.0, "scale": 4.0}
    scalers = [
        [scaler],
        [scaler, scaler],
        [],
        None,
        [None],
        [{"shift": NAN, "scale": 1.0}],
        [scaler],
    ]
    patience = [2, None, 0, 1, 2, 2, 2]
    losses = [
        [5, 4, 4, 6, 1],
        [NAN] * 7,
        [3, None, INF, 2, -INF],
        [1],
        [],
        [2, 2, 2],
        [9, 8, 7],
        [4, 5, 6, 7, 8, 9, 1],
    ]
    outputs = [
        ([1.0, NAN, 3.0, None, 5.0], [1.5, 2.0, INF, 4.0, 5.5, 6.0]),
        (None, [1.0]),
        ([], []),
        ([2.0], [2.5]),
    ]
    runs = [
        {
            "run_id": i,
            "sweep_id": i % 2,
            "network": "dense",
            "scaling": "both",
            "patience": p,
            "label_scalers": s,
        }
        for i, (p, s) in enumerate(zip(patience, scalers))
    ]
    epochs = [
        {"run_id": i, "epoch": 2 * e + 1, "val_loss": loss}
        for i, history in enumerate(losses)
        for e, loss in enumerate(history)
    ]
    samples = [
        {
            "run_id": i,
            "sample_no": n,
            "first_ts": datetime(2018, 3, 10, 23, 50),
            "y_true": y_true,
            "y_pred": y_pred,
        }
        for i in range(8)
        for n, (y_true, y_pred) in enumerate(outputs[3:] if i == 1 else outputs)
    ]
    return {"model_runs": runs, "epoch_losses": epochs * 2, "run_outputs": samples * 2}


def write_edge_case_tables(output_dir: Path, source_dir: str, keep_given: bool) -> str:
    """Write synthetic rows using the source tables' schemas, optionally including the source rows."""
    for table, rows in (_generate_market_rows() | _generate_model_run_rows()).items():
        source_table = pq.read_table(f"{source_dir}/{table}.parquet")
        rows = rows + (source_table.to_pylist() if keep_given or not rows else [])
        random.Random(0).shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)


def write_lines(
    output_dir: Path, source_dir: str, tables: dict[str, list[dict]]
) -> str:
    """Write every table with only the supplied rows, filling in line numbers and a default market, file and zone."""
    for table in SCHEMAS:
        defaults = {"market_id": 1, "file_path": "f", "name": "CTY"}
        rows = [
            defaults | {"line_no": line_no} | line
            for line_no, line in enumerate(tables.get(table, []))
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pq.read_schema(f"{source_dir}/{table}.parquet")),
            output_dir / f"{table}.parquet",
        )
    return str(output_dir)
