"""Helpers for UTC timestamps stored as ``timestamp_ntz``.

``timestamp_seconds``, ``timestamp_diff``, ``date_format``, ``date_trunc`` and Python datetime literals all depend
on the session time zone. These helpers don't.
"""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_add,
    expr,
    hour,
    lit,
    pmod,
    timestamp_add,
    unix_micros,
    when,
)

DAY_SECONDS = 24 * 3600

# Epoch seconds for the start of year 1 and the end of year 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799

TimestampLike = datetime | str


def as_utc(moment: TimestampLike) -> datetime:
    """Convert a datetime or ISO string to a naive UTC datetime. Naive inputs are assumed to be UTC."""
    value = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    return (
        value.astimezone(timezone.utc).replace(tzinfo=None) if value.tzinfo else value
    )


def utc_now() -> datetime:
    return as_utc(datetime.now(timezone.utc))


def at(moment: TimestampLike) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC."""
    return expr(f"TIMESTAMP_NTZ '{as_utc(moment).isoformat(' ')}'")


def _epoch() -> Column:
    return at("1970-01-01")


def is_valid_epoch(seconds: Column) -> Column:
    """Check whether epoch seconds fall within years 1 to 9999."""
    return seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)


def nullify_invalid_epoch(seconds: Column) -> Column:
    return when(is_valid_epoch(seconds), seconds)


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp, or null if outside years 1 to 9999."""
    return _epoch() + nullify_invalid_epoch(seconds).cast("interval second")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def days_between(start: Column, end: Column) -> Column:
    """Return the number of full 24-hour periods from ``start`` to a later ``end``."""
    return floor_div(seconds_between(start, end), DAY_SECONDS)


def to_epoch(timestamp: Column) -> Column:
    return seconds_between(_epoch(), timestamp)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def start_of_hour(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz") + hour(timestamp).cast(
        "interval hour"
    )


def end_of_day(timestamp: Column) -> Column:
    """Return midnight at the start of the following day."""
    return date_add(timestamp.cast("date"), 1).cast("timestamp_ntz")
