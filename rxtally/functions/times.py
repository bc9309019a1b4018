"""Arithmetic on ``timestamp_ntz`` values, independent of time zones and daylight saving time."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, pmod, timestamp_micros, trunc

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def timestamp_ntz_lit(value: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def month_start(timestamp: Column) -> Column:
    """Return the first day of the month as a date."""
    return trunc(timestamp.cast("date"), "month")


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return call_function("div", end - start, lit(timedelta(microseconds=1)))


def whole_days_between(start: Column, end: Column) -> Column:
    """Count 24-hour periods from ``start`` to ``end``, rounding down. Negative whenever ``end`` is earlier."""
    micros = micros_between(start, end)
    return call_function(
        "div", micros - pmod(micros, MICROS_PER_DAY), lit(MICROS_PER_DAY)
    )


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01 00:00, without time zone conversion."""
    return micros_between(timestamp_ntz_lit(date(1970, 1, 1)), timestamp)


def as_utc_timestamp(timestamp: Column) -> Column:
    """Interpret a ``timestamp_ntz`` as UTC. Watermarks and event-time windows need a zoned timestamp."""
    return timestamp_micros(epoch_micros(timestamp))
