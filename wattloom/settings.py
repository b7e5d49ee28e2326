"""Study configuration: zones, time settings, years and model hyperparameters."""

from __future__ import annotations

import tomllib
from dataclasses import dataclass, fields
from datetime import timedelta

HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)


@dataclass(frozen=True)
class Settings:
    """Parameters shared by all jobs. Every market has the same zones, stations and time settings."""

    zones: tuple[str, ...] = ("CTY", "LAKEVL", "UPLAND")
    target_zone: str = "CTY"
    market_total: str = "TOTAL"
    stations: tuple[str, ...] = ("A", "B", "C")

    time_zone: str = "America/New_York"
    standard_label: str = "EST"
    daylight_label: str = "EDT"
    standard_utc_offset_hours: float = -5
    step_minutes: int = 5

    first_year: int = 2016
    test_year: int = 2018

    longest_weather_outage: int = 15

    window_weeks: int = 4
    pool_steps: int = 12
    train_windows: int = 5000
    test_windows: int = 500
    window_seed: int = 37

    lasso_folds: int = 5
    lasso_penalties: int = 100
    forest_trees: int = 500
    forest_depth: int = 5
    forest_seed: int = 0
    top_features: int = 10

    boosted_trees: int = 100
    patience: int = 5
    nowcast_patience: int = 10

    # Cannot be changed after a stream first starts, so size it for expected state growth, not the current cluster.
    state_partitions: int = 16

    def __post_init__(self) -> None:
        if self.target_zone not in self.zones:
            raise ValueError(
                f"target zone {self.target_zone!r} is not one of {self.zones}"
            )
        if self.step_minutes < 1 or 60 % self.step_minutes:
            raise ValueError("step_minutes must divide an hour")
        if self.first_year >= self.test_year:
            raise ValueError("the test year must come after the first year")

    @classmethod
    def from_toml(cls, path: str) -> Settings:
        """Load settings from a TOML file whose keys are field names. Missing keys use their defaults."""
        with open(path, "rb") as file:
            overrides = tomllib.load(file)
        unknown_keys = overrides.keys() - {field.name for field in fields(cls)}
        if unknown_keys:
            raise ValueError(f"unknown settings in {path}: {sorted(unknown_keys)}")
        return cls(
            **{
                key: tuple(value) if isinstance(value, list) else value
                for key, value in overrides.items()
            }
        )

    @property
    def years(self) -> range:
        """The training years followed by the test year."""
        return range(self.first_year, self.test_year + 1)

    @property
    def step(self) -> timedelta:
        return timedelta(minutes=self.step_minutes)

    @property
    def standard_utc_offset(self) -> timedelta:
        """The standard-time UTC offset, which weather stations use all year."""
        return timedelta(hours=self.standard_utc_offset_hours)

    @property
    def daylight_utc_offset(self) -> timedelta:
        return self.standard_utc_offset + HOUR

    @property
    def day_steps(self) -> int:
        """Grid rows per day: the lag of real-time features and the length of the forecast horizon."""
        return DAY // self.step

    @property
    def week_steps(self) -> int:
        return 7 * self.day_steps

    @property
    def window_steps(self) -> int:
        """Grid rows in one input window of a sequence model."""
        return self.window_weeks * self.week_steps


DEFAULTS = Settings()
