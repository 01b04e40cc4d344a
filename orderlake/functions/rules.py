"""Predicates and aggregations shared by ingest lanes, audits and reports."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat_ws,
    lit,
    struct,
    translate,
    when,
)

from orderlake.schema import AMOUNT, CANCELLED, DELIVERED, PLACED, SHIPPED, STATUSES


def is_positive_quantity(quantity: Column) -> Column:
    return coalesce(quantity > 0, lit(False))


def is_valid_status(status: Column) -> Column:
    """Check for one of the four statuses (case- and whitespace-sensitive). Null is invalid."""
    return coalesce(status.isin(*STATUSES), lit(False))


def is_sale(status: Column) -> Column:
    """Check whether an order counts as a sale: its status is neither null nor cancelled."""
    return status.isNotNull() & (status != CANCELLED)


def is_placement() -> Column:
    return col("order_status") == PLACED


def is_resolution() -> Column:
    """Check whether the order is shipped, delivered or cancelled."""
    return col("order_status").isin(SHIPPED, DELIVERED, CANCELLED)


def is_non_empty(column: str) -> Column:
    """Check that the column is neither null nor an empty string."""
    return col(column).isNotNull() & (col(column) != "")


def first_matching_rule(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return coalesce(*(when(condition, name) for name, condition in conditions.items()))


def all_matching_rules(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if none match."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def strip_blanks(text: Column) -> Column:
    """Trim leading and trailing spaces and tabs."""
    return btrim(text, lit(" \t"))


def ascii_upper(text: Column) -> Column:
    """Uppercase only a-z, so that Unicode look-alikes are never converted to ASCII letters."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def to_amount(value: Column) -> Column:
    """Cast to the monetary type used for all published totals, treating null as zero."""
    return coalesce(value, lit(0)).cast(AMOUNT)


def sum_amount(value: Column | str) -> Column:
    return to_amount(F.sum(value))


def most_frequent(value_col: str, count_col: str, among: Column) -> Column:
    """Return the mode from per-value counts matching ``among``; ties go to the smallest value."""
    return F.min(when(among, struct(-col(count_col), value_col)))[value_col]
