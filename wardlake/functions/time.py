"""Date and time arithmetic in UTC.

Spark's ``to_date``, ``hour`` and ``date_trunc`` depend on the session time zone. These
expressions use epoch time instead, so results are the same in every session.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the period containing ``ts``, counted from the epoch."""
    return floor_div(unix_micros(ts), to_micros(period))


def next_period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the index of the first period that starts at or after ``ts``."""
    return -floor_div(-unix_micros(ts), to_micros(period))


def period_start(period_index: Column, period: timedelta) -> Column:
    """Return the start timestamp of the period with the given index."""
    return timestamp_micros(period_index.cast("long") * to_micros(period))


def truncate_to_hour(ts: Column | str) -> Column:
    """Truncate ``ts`` to the start of its UTC hour."""
    return period_start(period_number(ts, HOUR), HOUR)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of ``ts``."""
    return date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day (0 to 23)."""
    return pmod(period_number(ts, HOUR), lit(24)).cast("int")


def shift_timestamp(ts: Column | str, offset: timedelta) -> Column:
    """Shift ``ts`` by a fixed offset. Unlike adding an interval, this is unaffected by DST."""
    return timestamp_micros(unix_micros(ts) + to_micros(offset))


def elapsed(start: Column | str, end: Column | str, unit: timedelta) -> Column:
    """Return the elapsed time from ``start`` to ``end`` as a fractional number of units."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(unit)
