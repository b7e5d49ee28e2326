"""Definitions of the five feeds: their tables, archives, CSV headers and feature names."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from wattloom.functions.names import feature_name
from wattloom.operators.reshape import wide_column_name
from wattloom.settings import Settings

MARKET_KEYS = ("market_id",)
MARKET_TIME_KEYS = ("market_id", "ts")
ZONE_KEYS = ("market_id", "zone")
ZONE_TIME_KEYS = ("market_id", "zone", "ts")
SOURCE_ORDER = ("file_path", "line_no")

# Feed table columns mapped to their source CSV headers.
PRICE_HEADERS = {
    "lbmp": "LBMP ($/MWHr)",
    "losses": "Marginal Cost Losses ($/MWHr)",
    "congestion": "Marginal Cost Congestion ($/MWHr)",
}
TRUNCATED_CONGESTION_HEADER = "Marginal Cost Congestion ($/MWH"
LOAD_HEADER = "Load"
WEATHER_TIME_HEADER = "DATE"
WEATHER_HEADERS = {
    "drybulbtemperature": "HourlyDryBulbTemperature",
    "relativehumidity": "HourlyRelativeHumidity",
    "windspeed": "HourlyWindSpeed",
}

REALTIME_PREFIX = "realtime_"
FORECAST_PREFIX = "forecast_"


@dataclass(frozen=True)
class Feed:
    """A time series data source. ``measures`` maps the measures in its wide table to their CSV headers."""

    table: str
    archive: str
    stage: str
    prefix: str
    measures: dict[str, str] = field(hash=False)

    @property
    def chunk_weeks(self) -> int:
        """Chunk size in weeks: a few thousand timestamps per series, enough to amortize the Python call overhead."""
        return 4 if self in REALTIME_FEEDS else 26

    def labels(self, settings: Settings) -> tuple[str, ...]:
        """Return the zones or stations that the feed covers."""
        if self == WEATHER:
            return settings.stations
        return (
            (*settings.zones, settings.market_total)
            if self == LOAD_FORECASTS
            else settings.zones
        )

    def columns(self, settings: Settings) -> dict[str, tuple[str, str]]:
        """Map each value column of the wide table to its CSV header and its zone or station."""
        return {
            (
                label.lower()
                if self == LOAD_FORECASTS
                else wide_column_name(measure, label)
            ): (header, label)
            for measure, header in self.measures.items()
            for label in self.labels(settings)
        }

    def features(self, settings: Settings) -> dict[str, str]:
        """Map each of the feed's feature names to its source column in the wide table."""
        return {
            feature_name(self.prefix, *series): column
            for column, series in self.columns(settings).items()
        }


DAY_AHEAD_PRICES = Feed(
    "day_ahead_prices",
    "damlbmp",
    "consolidate_day_ahead_prices",
    FORECAST_PREFIX,
    PRICE_HEADERS,
)
REALTIME_PRICES = Feed(
    "realtime_prices",
    "realtime",
    "consolidate_realtime_prices",
    REALTIME_PREFIX,
    PRICE_HEADERS,
)
LOAD_FORECASTS = Feed(
    "load_forecasts",
    "isolf",
    "consolidate_load_forecast",
    FORECAST_PREFIX,
    {"load": LOAD_HEADER},
)
REALTIME_LOADS = Feed(
    "realtime_loads",
    "pal",
    "consolidate_realtime_load",
    REALTIME_PREFIX,
    {"load": LOAD_HEADER},
)
WEATHER = Feed("weather_reports", "weather", "clean_weather", "", WEATHER_HEADERS)

PRICE_FEEDS = (DAY_AHEAD_PRICES, REALTIME_PRICES)
HOURLY_FEEDS = (DAY_AHEAD_PRICES, LOAD_FORECASTS)
REALTIME_FEEDS = (REALTIME_PRICES, REALTIME_LOADS)
MARKET_FEEDS = (*PRICE_FEEDS, LOAD_FORECASTS, REALTIME_LOADS)
ALL_FEEDS = (*MARKET_FEEDS, WEATHER)


def all_features(settings: Settings) -> list[str]:
    """Return the value columns of the feature table, in order."""
    return [feature for feed in ALL_FEEDS for feature in feed.features(settings)]


def check_features(features: Iterable[str], settings: Settings) -> None:
    """Raise ``ValueError`` for names that are not columns of the feature table."""
    unknown = sorted(set(features) - set(all_features(settings)))
    if unknown:
        raise ValueError(f"unknown features: {unknown}")


def day_ahead_feature(settings: Settings) -> str:
    """Return the feature name of the target zone's day-ahead price."""
    return feature_name(FORECAST_PREFIX, PRICE_HEADERS["lbmp"], settings.target_zone)


def target_feature(settings: Settings) -> str:
    """Return the feature name of the target zone's real-time price, which the models predict."""
    return feature_name(REALTIME_PREFIX, PRICE_HEADERS["lbmp"], settings.target_zone)


def price_features(settings: Settings) -> list[str]:
    """Return the feature names of the target zone's day-ahead and real-time prices."""
    return [day_ahead_feature(settings), target_feature(settings)]


def core_features(settings: Settings) -> list[str]:
    """Return the target zone's two price and two load features, the input channels of saved neural networks."""
    loads = [
        feature_name(prefix, LOAD_HEADER, settings.target_zone)
        for prefix in (FORECAST_PREFIX, REALTIME_PREFIX)
    ]
    return [*price_features(settings), *loads]
