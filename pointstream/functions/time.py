"""Time helpers: parse ranges and widths, bucket times, derive UTC dates.

All arithmetic is on epoch microseconds, so results never depend on the
session time zone.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "us": 1,
    "microsecond": 1,
    "ms": 1_000,
    "millisecond": 1_000,
    "s": MICROS_PER_SECOND,
    "sec": MICROS_PER_SECOND,
    "second": MICROS_PER_SECOND,
    "m": 60 * MICROS_PER_SECOND,
    "min": 60 * MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "h": 3_600 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "d": MICROS_PER_DAY,
    "day": MICROS_PER_DAY,
    "w": 7 * MICROS_PER_DAY,
    "week": 7 * MICROS_PER_DAY,
}
_DURATION = re.compile(r"^\s*(\d+)\s*([a-z]+?)s?\s*$")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def duration_micros(value: str | int | float | dt.timedelta) -> int:
    """Length of a duration in microseconds.

    Accepts a ``timedelta``, a number of seconds, or text such as
    ``"15 minutes"``, ``"1 hour"`` or ``"10s"``.
    """
    if isinstance(value, dt.timedelta):
        micros = round(value.total_seconds() * MICROS_PER_SECOND)
    elif isinstance(value, (int, float)):
        micros = round(value * MICROS_PER_SECOND)
    else:
        match = _DURATION.match(value.lower())
        if not match or match.group(2) not in _UNITS:
            raise ValueError(f"not a duration: {value!r}")
        micros = int(match.group(1)) * _UNITS[match.group(2)]
    if micros <= 0:
        raise ValueError(f"duration must be positive: {value!r}")
    return micros


def to_utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """An aware UTC datetime; naive values and zone-less text are taken as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.strip().replace("Z", "+00:00"))
    elif isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def epoch_micros(value: str | dt.datetime | dt.date) -> int:
    """Microseconds since the Unix epoch of a UTC instant."""
    delta = to_utc(value) - _EPOCH
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def ts_lit(value: str | dt.datetime | dt.date | int) -> Column:
    """A timestamp literal from an instant (or epoch microseconds), zone independent."""
    micros = value if isinstance(value, int) else epoch_micros(value)
    return F.timestamp_micros(F.lit(micros))


def from_epoch_micros(micros: int) -> dt.datetime:
    """The aware UTC datetime of epoch microseconds."""
    return _EPOCH + dt.timedelta(microseconds=micros)


def utc_date_of(value: str | dt.datetime | dt.date) -> dt.date:
    return to_utc(value).date()


def bucket_start(time: Column | str, width_us: int) -> Column:
    """Start of the epoch-aligned, half-open bucket of ``width_us`` holding ``time``."""
    micros = F.unix_micros(F.col(time) if isinstance(time, str) else time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_us)))


def utc_date(time: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(time) if isinstance(time, str) else time)
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def grid_bounds(start, end, width_us: int) -> tuple[int, int]:
    """First and last bucket index (epoch micros // width) of a range's grid."""
    lo = epoch_micros(start) // width_us
    hi = epoch_micros(end) // width_us
    if hi < lo:
        raise ValueError("range end precedes its start")
    return lo, hi
