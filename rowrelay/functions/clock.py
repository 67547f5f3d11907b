"""UTC date and time arithmetic on epoch values, so that results never depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_format,
    date_from_unix_date,
    lit,
    pmod,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_micros,
    when,
)

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The first and last millisecond of the years 1 to 9999.
MIN_MILLIS = -62_135_596_800_000
MAX_MILLIS = 253_402_300_799_999


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division; ``/`` would cast to double."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length, epoch-aligned period that contains the timestamp."""
    return floor_div(unix_micros(timestamp), period_micros)


def period_start(index: Column, period_micros: int) -> Column:
    return timestamp_micros(index * period_micros)


def epoch_day_to_date(epoch_day: Column) -> Column:
    return date_from_unix_date(epoch_day.try_cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return epoch_day_to_date(period_index(timestamp, MICROS_PER_DAY))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def format_month(date: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp. Return null outside the years 1 to 9999 to avoid overflow."""
    return when(millis.between(MIN_MILLIS, MAX_MILLIS), timestamp_millis(millis))


def format_utc_timestamp(timestamp_expr: str) -> str:
    """Build a SQL expression that formats a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    micros_expr = f"unix_micros({timestamp_expr})"
    wall_time_expr = f"CAST(timestampadd(MICROSECOND, {micros_expr}, TIMESTAMP_NTZ'1970-01-01 00:00:00') AS STRING)"
    return f"concat(substring_index({wall_time_expr}, '.', 1), '.', lpad(pmod({micros_expr}, 1000000), 6, '0'))"


def parse_utc_timestamp(text_expr: str) -> str:
    """Build a SQL expression that parses a naive timestamp as UTC; a plain cast would use the session time zone."""
    return f"CAST(concat(trim(CAST({text_expr} AS STRING)), 'Z') AS TIMESTAMP)"
