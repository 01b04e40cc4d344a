"""Parse raw input strings into typed values. Invalid input yields null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    octet_length,
    overlay,
    regexp_extract,
    substring,
    when,
)

from orderlake.functions.times import MINUTE, add_micros
from orderlake.schema import PRICE, TOTAL

# Spark's casts alone are too lenient: they accept "2025" as a timestamp and "1d" as a number.
_PADDING_PATTERN = r"\p{IsWhite_Space}*+"
_INTEGER_PATTERN = rf"\A{_PADDING_PATTERN}([+-]?\d++){_PADDING_PATTERN}\z"
_DECIMAL_PATTERN = rf"\A{_PADDING_PATTERN}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){_PADDING_PATTERN}\z"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:\.\d++)?)?"
_ZONE_PATTERN = r"Z|[+-](?:[01]\d|2[0-3]):[0-5]\d"
_LOCAL_DATETIME_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:\z|{_TIME_PATTERN}(?=(?:{_ZONE_PATTERN})?\z))"
)


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return regexp_extract(text, _INTEGER_PATTERN, 1).try_cast("bigint")


def parse_price(text: Column) -> Column:
    """Parse a finite decimal, rounding half away from zero to six places."""
    number = regexp_extract(text, _DECIMAL_PATTERN, 1)
    # Short-circuit tiny values: rounding a decimal like 1e-999999999 to zero would take minutes.
    has_exponent = text.contains("e") | text.contains("E")
    is_negligible = has_exponent & (F.abs(number.try_cast("double")) < 1e-7)
    return when(is_negligible, "0").otherwise(number).try_cast(PRICE)


def order_total(quantity: Column, unit_price: Column) -> Column:
    """Return quantity times price, rounded half away from zero to cents, or null on overflow."""
    return F.round(quantity.cast("decimal(19,0)") * unit_price.cast(PRICE), 2).try_cast(
        TOTAL
    )


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time (default midnight) and zone (default UTC)."""
    local_datetime = overlay(
        lit("YYYY-MM-DDT00:00:00"), regexp_extract(text, _LOCAL_DATETIME_PATTERN, 0), 1
    )
    local_as_utc = concat(local_datetime, lit("Z")).try_cast("timestamp")
    return add_micros(local_as_utc, -_parse_offset_minutes(text) * MINUTE)


def _parse_offset_minutes(text: Column) -> Column:
    sign = when(octet_length(text) > len("YYYY-MM-DD"), substring(text, -6, 1))
    hours, minutes = (
        substring(text, start, 2).try_cast("bigint") for start in (-5, -2)
    )
    abs_offset = hours * 60 + minutes
    return when(sign == "+", abs_offset).when(sign == "-", -abs_offset).otherwise(0)


def order_date(text: Column) -> Column:
    """Parse the local date of an ISO 8601 timestamp, ignoring its UTC offset."""
    return substring(text, 1, len("YYYY-MM-DD")).try_cast("date")
