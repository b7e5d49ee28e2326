"""Time arithmetic on ``timestamp_ntz`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided because they first cast to the session
time zone, which shifts timestamps that don't exist in that zone, such as those in a DST gap.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from functools import cache
from typing import NamedTuple
from zoneinfo import ZoneInfo

from wattloom.functions.sql import literal

MICROSECOND = timedelta(microseconds=1)
_EPOCH = literal(datetime(1970, 1, 1))

# Timestamp formats in feed files: MM/dd/yyyy HH:mm with optional seconds, and yyyy-MM-ddTHH:mm:ss.
_US_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
_ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def to_micros(time: str) -> str:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return f"(({time} - {_EPOCH}) div {literal(MICROSECOND)})"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return f"({_EPOCH} + {literal(MICROSECOND)} * ({micros}))"


def floor_time(time: str, step: timedelta) -> str:
    """Round a timestamp down to a multiple of ``step``."""
    return f"({time} - {literal(MICROSECOND)} * pmod({to_micros(time)}, {step // MICROSECOND}L))"


def on_grid(time: str, step: timedelta) -> str:
    """Check whether a timestamp is an exact multiple of ``step``."""
    return f"(pmod({to_micros(time)}, {step // MICROSECOND}L) = 0)"


def step_number(time: str, step: timedelta) -> str:
    """Return the step index of a grid-aligned timestamp. Consecutive steps have consecutive indices."""
    return f"(({time} - {_EPOCH}) div {literal(step)})"


def year_month(time: str) -> str:
    """Format a timestamp or date as YYYY-MM."""
    return f"left(string({time}), 7)"


def parse_wall_time(text: str) -> str:
    """Parse a timestamp in one of the feed formats, returning null for other formats and invalid dates."""
    year = f"substr({text}, 7, 4)"
    month = f"substr({text}, 1, 2)"
    day = f"substr({text}, 4, 2)"
    iso_text = f"concat({year}, '-', {month}, '-', {day}, substr({text}, 11))"
    return (
        f"try_cast(CASE WHEN {text} RLIKE r'{_US_TIME_PATTERN}' THEN {iso_text} "
        f"WHEN {text} RLIKE r'{_ISO_TIME_PATTERN}' THEN {text} END AS timestamp_ntz)"
    )


class OffsetTransition(NamedTuple):
    """A change in a time zone's UTC offset, taking effect at the UTC time ``at``."""

    at: datetime
    before: timedelta
    after: timedelta

    @property
    def wall_times(self) -> tuple[datetime, datetime]:
        """The half-open range of local times that the transition skips or repeats."""
        return self.at + min(self.before, self.after), self.at + max(
            self.before, self.after
        )


def _utc_offset(zone: str, utc_time: datetime) -> timedelta:
    return utc_time.replace(tzinfo=UTC).astimezone(ZoneInfo(zone)).utcoffset()


@cache
def _find_offset_transitions(
    zone: str, start: datetime, end: datetime
) -> tuple[OffsetTransition, ...]:
    transitions = []
    for day in (start + timedelta(days=n) for n in range(-1, (end - start).days + 1)):
        before, after = _utc_offset(zone, day), _utc_offset(
            zone, day + timedelta(days=1)
        )
        if before != after:
            minutes = (day + timedelta(minutes=n) for n in range(24 * 60 + 1))
            transitions.append(
                OffsetTransition(
                    next(m for m in minutes if _utc_offset(zone, m) == after),
                    before,
                    after,
                )
            )
    return tuple(transitions)


class TimeZoneConverter:
    """Builds SQL expressions that convert between local wall-clock time and UTC.

    ``years`` is only a performance hint for where most of the data falls. Around those years, offsets are inlined
    as a few comparisons, which is several times faster than the ``convert_timezone`` fallback used elsewhere.
    """

    def __init__(self, zone: str, years: range):
        self.zone = zone
        self._start = datetime(years.start - 1, 12, 1)
        self._end = datetime(years.stop, 2, 1)
        self._changes = _find_offset_transitions(zone, self._start, self._end)

    def _is_inlined(self, time: str) -> str:
        return f"{time} >= {literal(self._start)} AND {time} < {literal(self._end)}"

    def _offset(self, time: str, boundaries: list[datetime]) -> str:
        offset = literal(_utc_offset(self.zone, self._start - timedelta(days=1)))
        for boundary, transition in zip(boundaries, self._changes):
            offset = f"if({time} >= {literal(boundary)}, {literal(transition.after)}, {offset})"
        return offset

    def to_local(self, ts: str) -> str:
        """Convert a UTC timestamp to local time."""
        offset = self._offset(ts, [transition.at for transition in self._changes])
        return f"if({self._is_inlined(ts)}, {ts} + {offset}, convert_timezone('UTC', {literal(self.zone)}, {ts}))"

    def to_utc(self, local_ts: str) -> str:
        """Convert local time to UTC. Ambiguous times use the first occurrence; nonexistent times shift forward."""
        offset = self._offset(
            local_ts, [transition.wall_times[1] for transition in self._changes]
        )
        return f"if({self._is_inlined(local_ts)}, {local_ts} - {offset}, convert_timezone({literal(self.zone)}, 'UTC', {local_ts}))"

    def may_be_irregular(self, local_ts: str) -> str:
        """Match all nonexistent or ambiguous local times, with few false positives. Supports predicate pushdown."""
        ranges = (transition.wall_times for transition in self._changes)
        predicates = [
            f"({local_ts} >= {literal(start)} AND {local_ts} < {literal(end)})"
            for start, end in ranges
        ]
        return (
            "("
            + " OR ".join([f"NOT ({self._is_inlined(local_ts)})", *predicates])
            + ")"
        )


def year_start_utc(year: int, zone: str) -> datetime:
    """Return the UTC time at which a year begins in the given time zone."""
    return (
        datetime(year, 1, 1, tzinfo=ZoneInfo(zone)).astimezone(UTC).replace(tzinfo=None)
    )


def in_years(ts: str, years: range, zone: str) -> str:
    """Check whether a UTC timestamp falls within the given calendar years in a time zone."""
    return f"({ts} >= {literal(year_start_utc(years.start, zone))} AND {ts} < {literal(year_start_utc(years.stop, zone))})"


def from_fixed_offset(local_ts: str, utc_offset: timedelta) -> str:
    """Convert a local timestamp with a fixed offset (no DST) to UTC."""
    return f"({local_ts} - {literal(utc_offset)})"


def format_with_offset(ts: str, local_ts: str) -> str:
    """Build a string such as ``2016-11-06 01:00:00-04:00`` from a UTC timestamp and its local time."""
    minutes = f"abs(({local_ts} - {ts}) div INTERVAL 1 MINUTE)"
    return (
        f"concat(string({local_ts}), if({local_ts} < {ts}, '-', '+'), "
        f"lpad(string({minutes} div 60), 2, '0'), ':', lpad(string({minutes} % 60), 2, '0'))"
    )


def parse_with_offset(text: str) -> str:
    """Parse the output of :func:`format_with_offset` as a UTC timestamp, returning null if it is invalid."""
    sign = f"CASE substr({text}, -6, 1) WHEN '-' THEN -1 WHEN '+' THEN 1 END"
    minutes = f"try_cast(substr({text}, -5, 2) AS int) * 60 + try_cast(substr({text}, -2) AS int)"
    return f"(try_cast(left({text}, length({text}) - 6) AS timestamp_ntz) - INTERVAL 1 MINUTE * {sign} * ({minutes}))"
