"""Compute incremental changes to merged orders and sales totals from newly staged rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, inline, lit, struct

from orderlake.functions.rules import is_sale
from orderlake.operators.joins import null_safe_join, filter_by_keys
from orderlake.operators.totals import net_totals
from orderlake.schema import AMOUNT, LONG, STAGED_ORDER_SCHEMA, nullable_schema
from orderlake.sinks.keyed import KeyedTable, build_totals_table
from orderlake.sinks.tables import Step
from orderlake.warehouse.merge import INGEST_ORDERING, latest_by_ingest
from orderlake.warehouse.sales import SALES_MEASURES

DAY_AND_REGION = ("order_date", "region")


def build_merged_orders_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, STAGED_ORDER_SCHEMA, latest_by_ingest)


def build_sales_table(
    spark: SparkSession, path: str, group_cols: Sequence[str]
) -> KeyedTable:
    """Build a table of sales totals that accumulates :func:`compute_sales_deltas` output."""
    key_types = {name: STAGED_ORDER_SCHEMA[name].dataType for name in group_cols}
    schema = nullable_schema(**key_types, order_count=LONG, units=LONG, revenue=AMOUNT)
    return build_totals_table(spark, path, schema, SALES_MEASURES)


def get_order_changes(orders: KeyedTable, step: Step) -> DataFrame:
    """Return the ``before`` and ``after`` merged rows of each order upserted by the last ``step``.

    Both are structs; ``before`` is null for a new order. The scan is pruned to the stored pages
    that may contain those orders.
    """
    row_struct = struct(*INGEST_ORDERING)
    incoming_df = orders.rows_of(step)
    previous_df = orders.read_keys(
        lambda df: filter_by_keys(df, incoming_df, "order_id"),
        orders.version_before(step),
    )
    return null_safe_join(
        incoming_df.select("order_id", row_struct.alias("arrived")),
        previous_df.select("order_id", row_struct.alias("before")),
        ["order_id"],
        "left",
    ).select("order_id", "before", greatest("before", "arrived").alias("after"))


def compute_sales_deltas(changes: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the net sales change per group by retracting old rows and adding new ones."""

    def build_delta(order: Column, sign: int) -> Column:
        return struct(
            *(order[name].alias(name) for name in group_cols),
            lit(sign).cast(LONG).alias("order_count"),
            (sign * order["quantity"]).alias("units"),
            (sign * order["order_total"]).cast(AMOUNT).alias("revenue"),
            is_sale(order["order_status"]).alias("counts"),
        )

    deltas = array(build_delta(col("before"), -1), build_delta(col("after"), 1))
    return net_totals(
        changes.select(inline(deltas)).filter("counts").drop("counts"), SALES_MEASURES
    )
