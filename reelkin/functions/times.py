"""UTC time bucketing, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _floor_micros(timestamp: Column | str, interval_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(interval_micros))


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floor_micros(timestamp, _HOUR_MICROS))


def to_utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    days = F.call_function(
        "div", _floor_micros(timestamp, _DAY_MICROS), F.lit(_DAY_MICROS)
    )
    return F.date_from_unix_date(days.cast("int"))
