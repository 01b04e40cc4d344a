"""Calendar arithmetic in UTC."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    trunc,
    unix_date,
    unix_micros,
    when,
)

# Lengths of time in microseconds, the resolution of a timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def to_epoch_micros(instant: datetime) -> int:
    """Microseconds since 1970. A time without a zone is UTC."""
    zoned = instant if instant.tzinfo else instant.replace(tzinfo=UTC)
    return (zoned - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def at_micros(micros: int | None) -> Column:
    """The instant that many microseconds after 1970, as a constant that scans can filter by."""
    return timestamp_micros(lit(micros).cast("long"))


def floor_div(value: Column, divisor: int | Column) -> Column:
    """Whole-number division towards minus infinity, exact for all 64-bit values."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def period_index(instant: Column | str, length: int) -> Column:
    """How many whole periods of ``length`` lie between 1970 and the instant."""
    return floor_div(unix_micros(instant), length)


def utc_date(instant: Column | str) -> Column:
    return date_from_unix_date(period_index(instant, DAY).cast("int"))


def month_start(date: Column | str) -> Column:
    """The first day of the date's month."""
    return trunc(date, "month")


def order_month() -> Column:
    return month_start("order_date").alias("order_month")


def add_micros(instant: Column | str, length: int | Column) -> Column:
    return timestamp_micros(unix_micros(instant) + length)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def date_range(first: Column | str, last: Column | str) -> Column:
    """All dates from ``first`` through ``last``; null if there are none."""
    start, end = unix_date(first), unix_date(last)
    return when(start <= end, transform(sequence(start, end), date_from_unix_date))
