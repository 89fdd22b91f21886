"""Date and time expressions for Unix epoch seconds. All use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, trunc, when

HOUR = 3600
DAY = 24 * HOUR
WEEK = 7 * DAY

START_OF_YEAR_1 = -62_135_596_800
START_OF_YEAR_10000 = 253_402_300_800


def is_valid_epoch(seconds: str = "timestamp") -> Column:
    """Check that epoch seconds fall within years 1 to 9999. False for NaN and infinities, null for null input."""
    return expr(
        f"{seconds} >= {START_OF_YEAR_1}D AND {seconds} < {START_OF_YEAR_10000}D"
    )


def utc_day(seconds: str = "timestamp") -> Column:
    """Convert epoch seconds to a UTC date, or null if out of range."""
    return when(
        is_valid_epoch(seconds),
        expr(f"date_from_unix_date(int(floor(floor({seconds}) / {DAY})))"),
    )


def utc_month(seconds: str = "timestamp") -> Column:
    """Truncate epoch seconds to the first day of the UTC month, or null if out of range."""
    return trunc(utc_day(seconds), "month")


def date_to_epoch(day: str = "day") -> Column:
    """Convert a date to epoch seconds at midnight, as a double; a 32-bit float would lose precision after 2038."""
    return expr(f"unix_date({day}) * {DAY}D")


def epoch_to_timestamp(seconds: str = "timestamp") -> Column:
    """Convert epoch seconds to a timestamp rounded to the nearest microsecond, or null if out of range.

    The fractional part is scaled separately from the whole seconds to preserve precision in all years.
    """
    micros = f"floor({seconds}) * 1000000 + bigint(rint(({seconds} - floor({seconds})) * 1e6))"
    return when(is_valid_epoch(seconds), expr(f"timestamp_micros({micros})"))


def timestamp_to_utc_date(column: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return utc_day(f"unix_seconds({column})")


def delivery_delay() -> Column:
    """Return the seconds from a report's event time to its arrival; negative if the vessel's clock is ahead."""
    return expr("unix_micros(received_at) / 1e6 - timestamp")


def hours_between(start: str, end: str) -> Column:
    """Return the hours from ``start`` to ``end``, both given in epoch seconds."""
    return expr(f"({end} - {start}) / {HOUR}")
