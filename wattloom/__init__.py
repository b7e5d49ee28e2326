"""Prepare and forecast electricity prices, loads and weather with Spark."""

from wattloom.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]
__version__ = "0.1.0"
