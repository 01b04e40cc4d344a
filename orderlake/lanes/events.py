"""Streaming lane: parse and validate raw JSON messages and stage them as orders.

All transformations are stateless and shuffle-free, so they work on batch and streaming DataFrames.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, btrim, coalesce, col, lit, nullif, when

from orderlake.functions.coercion import (
    order_date,
    order_total,
    parse_integer,
    parse_iso_timestamp,
    parse_price,
)
from orderlake.functions.json_text import has_type, decode_utf8, with_members
from orderlake.functions.rules import (
    first_matching_rule,
    is_valid_status,
    is_positive_quantity,
)
from orderlake.lanes.staging import conform_orders, add_lineage_columns
from orderlake.operators.projection import with_columns_evaluated_once
from orderlake.schema import REQUIRED_EVENT_FIELDS, STREAMING

VALID = "valid"

_TEXT_KEYS = ("order_id", "customer_id", "product_id", "order_status", "region")
_NUMBER_KEYS = ("quantity", "unit_price")
_ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"


def decode_events(messages: DataFrame, optional_keys: Sequence[str] = ()) -> DataFrame:
    """Add the parsed ``event`` (null for invalid JSON) and ``absent``, its missing required keys."""
    member_types = dict.fromkeys(REQUIRED_EVENT_FIELDS, "string")
    member_types |= dict.fromkeys((*_NUMBER_KEYS, *optional_keys), "variant")
    decoded = with_members(
        messages, decode_utf8(col("payload")), member_types, REQUIRED_EVENT_FIELDS
    )
    return decoded.withColumnRenamed("members", "event")


def coerce_quantity(value: Column) -> Column:
    """Coerce a JSON number (truncated), boolean (1 or 0) or digit string to an integer."""
    truncated = when(~has_type(value, "STRING"), value.try_cast("bigint"))
    return coalesce(parse_integer(value.cast("string")), truncated)


def coerce_price(value: Column) -> Column:
    """Coerce a JSON number, decimal string or boolean (1 or 0) to a price."""
    text = value.cast("string")
    is_boolean = text.isin("true", "false") & has_type(value, "BOOLEAN")
    return parse_price(
        when(is_boolean, value.try_cast("int").cast("string")).otherwise(text)
    )


def _string_or_null(value: Column) -> Column:
    return when(has_type(value, "STRING"), value.cast("string"))


def judge_events(
    messages: DataFrame,
    check_price: bool = True,
    repair_status: Callable[[Column], Column] = lambda status: status,
    optional_keys: Sequence[str] = (),
) -> DataFrame:
    """Validate each ``payload`` and add a ``verdict``: ``valid``, or the first rule that fails.

    Also adds ``missing`` (the missing required keys), ``sent_status`` and the parsed order columns,
    which are only meaningful for valid events. ``created_at`` and ``updated_at`` are both set to
    the event timestamp; payload fields with those names are ignored like any other extra key.
    """
    event = col("event")
    event_time = col("event.event_timestamp")
    parsed_columns = {
        **{key: event[key] for key in _TEXT_KEYS},
        **{key: _string_or_null(event[key]) for key in optional_keys},
        "sent_status": event["order_status"],
        "order_status": repair_status(event["order_status"]),
        "quantity": coerce_quantity(event["quantity"]),
        "unit_price": coerce_price(event["unit_price"]),
        "updated_at": parse_iso_timestamp(event_time),
        "order_date": order_date(event_time),
        "missing": array_join("absent", ","),
    }
    events = (
        decode_events(messages, optional_keys)
        .withColumns(parsed_columns)
        .withColumn("order_total", order_total(col("quantity"), col("unit_price")))
    )
    error_conditions = {
        "bad_json": event.isNull(),
        "missing_keys": col("missing") != "",
        "bad_quantity": col("quantity").isNull(),
        "bad_price": col("order_total").isNull() & check_price,
        "nonpositive_quantity": ~is_positive_quantity(col("quantity")),
        "bad_status": ~is_valid_status(col("order_status")),
        "bad_timestamp": col("updated_at").isNull(),
    }
    output_columns = {name: col(name) for name in (*parsed_columns, "order_total")} | {
        "created_at": col("updated_at"),
        "missing": nullif("missing", lit("")),
        "verdict": coalesce(first_matching_rule(error_conditions), lit(VALID)),
    }
    return with_columns_evaluated_once(events, **output_columns).drop("event", "absent")


def is_valid() -> Column:
    return col("verdict") == VALID


def filter_valid_events(messages: DataFrame, *optional_keys: str) -> DataFrame:
    """Return valid messages with their order columns and the string values of ``optional_keys``."""
    return judge_events(messages, optional_keys=optional_keys).filter(is_valid())


def stage_events(events: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Stage one row per valid event. Duplicate and late events are left for the merge to resolve."""
    return conform_orders(add_lineage_columns(events, STREAMING, ingested_at))


def extract_line_payloads(lines: DataFrame) -> DataFrame:
    """Replace each ``line`` of an event file with a trimmed ``payload``, dropping blank lines."""
    trimmed = btrim("line", lit(_ASCII_WHITE_SPACE))
    return (
        lines.filter(trimmed != "")
        .withColumn("payload", trimmed.cast("binary"))
        .drop("line")
    )


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Validate event file lines before publishing. Price validation is left to the loader."""
    return judge_events(extract_line_payloads(lines), check_price=False)
