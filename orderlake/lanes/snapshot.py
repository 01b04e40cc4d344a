"""Batch lane: stage orders from a full extract of the order database."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, trim

from orderlake.functions.coercion import order_total
from orderlake.functions.times import utc_date
from orderlake.lanes.staging import conform_orders, add_lineage_columns
from orderlake.operators.ranking import max_row_per_key, with_tiebreakers
from orderlake.schema import BATCH, SOURCE_COLUMNS

_UPDATE_ORDERING = with_tiebreakers(
    ("updated_at", "product_id", "quantity", "order_status"), SOURCE_COLUMNS
)


def is_loadable() -> Column:
    """Require an order id, a positive quantity and a non-negative price. Status is not checked."""
    return (
        col("order_id").isNotNull() & (col("quantity") > 0) & (col("unit_price") >= 0)
    )


def filter_snapshot_quality(snapshot: DataFrame) -> DataFrame:
    return snapshot.filter(is_loadable())


def get_latest_orders(snapshot: DataFrame) -> DataFrame:
    """Return the most recently updated row for each order."""
    return max_row_per_key(snapshot, ["order_id"], _UPDATE_ORDERING)


def trim_region(orders: DataFrame) -> DataFrame:
    return orders.withColumn("region", trim("region"))


def stage_snapshot(snapshot: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Stage one row per order.

    Invalid rows are dropped before deduplication, so each order keeps its latest valid version.
    """
    orders = trim_region(
        get_latest_orders(filter_snapshot_quality(snapshot))
    ).withColumns(
        {
            "order_total": order_total(col("quantity"), col("unit_price")),
            "order_date": utc_date("created_at"),
        }
    )
    return conform_orders(add_lineage_columns(orders, BATCH, ingested_at))
