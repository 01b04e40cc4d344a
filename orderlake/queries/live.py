"""Streaming views, each read after all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.queries.data_folder import DataFolder
from orderlake.schema import STREAMING
from orderlake.session import create_scratch_dir
from orderlake.streaming.messages import CurrentOrders, DistinctEvents, RejectRate
from orderlake.streaming.placements import CategoryDemand, CustomerSessions
from orderlake.streaming.sales import SalesTotals
from orderlake.streaming.shipping import ShippingBreaches
from orderlake.warehouse.sales import select_top_products


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each order by event time."""
    data = DataFolder(spark, data_dir)
    view = CurrentOrders(spark, create_scratch_dir(spark, "current-orders"))
    return view.catch_up(data.message_stream())


def stream_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redeliveries and producer retries to one row per business event."""
    data = DataFolder(spark, data_dir)
    view = DistinctEvents(spark, create_scratch_dir(spark, "distinct-events"))
    return view.catch_up(data.message_stream())


def stream_reject_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly message rejection rate, with alerts."""
    data = DataFolder(spark, data_dir)
    view = RejectRate(spark, create_scratch_dir(spark, "reject-rate"))
    return view.catch_up(data.message_stream())


def stream_daily_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by region, updated incrementally from all three lanes."""
    data = DataFolder(spark, data_dir)
    view = SalesTotals(spark, create_scratch_dir(spark, "daily-sales"))
    return view.catch_up(data.staged_stream())


def stream_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue, updated incrementally from all three lanes."""
    data = DataFolder(spark, data_dir)
    view = SalesTotals(
        spark, create_scratch_dir(spark, "product-sales"), by=["product_id"]
    )
    return select_top_products(view.catch_up(data.staged_stream()).drop("order_count"))


def stream_category_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate placed orders by category over 24-hour sliding windows."""
    data = DataFolder(spark, data_dir)
    view = CategoryDemand(data.catalog(), create_scratch_dir(spark, "category-demand"))
    return view.catch_up(data.staged_stream(STREAMING))


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's placed orders into checkout sessions."""
    data = DataFolder(spark, data_dir)
    view = CustomerSessions(spark, create_scratch_dir(spark, "sessions"))
    return view.catch_up(data.staged_stream(STREAMING))


def stream_shipping_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were neither shipped nor cancelled within the 72-hour SLA."""
    data = DataFolder(spark, data_dir)
    view = ShippingBreaches(spark, create_scratch_dir(spark, "shipping-breaches"))
    return view.catch_up(data.staged_stream(STREAMING))
