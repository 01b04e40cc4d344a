"""Reports on sales, products, customers and the order lifecycle."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.analytics import activity, baskets, customers, lifecycle, products, sales
from orderlake.queries.data_folder import DataFolder
from orderlake.schema import STREAMING
from orderlake.session import create_scratch_dir
from orderlake.sinks.tables import Table, materialize


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with validity intervals."""
    return lifecycle.status_history(DataFolder(spark, data_dir).staged())


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order status transitions and their durations."""
    return lifecycle.status_transitions(DataFolder(spark, data_dir).staged(STREAMING))


def order_fulfilment_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return median and 90th-percentile hours to shipping and delivery, per region and month."""
    return lifecycle.fulfilment_times(DataFolder(spark, data_dir).staged(STREAMING))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day backlog of unshipped orders per region."""
    return lifecycle.open_backlog(DataFolder(spark, data_dir).staged(STREAMING))


def sales_as_of_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time monthly sales as of each month end."""
    return sales.sales_as_of_month_ends(DataFolder(spark, data_dir).staged())


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and customers by month, region and category, with all subtotals."""
    data = DataFolder(spark, data_dir)
    return sales.sales_cube(data.orders(), data.catalog())


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per region, with rolling and growth metrics."""
    return sales.daily_trend(DataFolder(spark, data_dir).orders())


def daily_sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a region's revenue is anomalous for the day of the week."""
    return sales.detect_daily_anomalies(DataFolder(spark, data_dir).orders())


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cancellation rates and lost revenue by month, region and category."""
    data = DataFolder(spark, data_dir)
    return sales.cancellation_rates(data.orders(), data.catalog())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate order value quantiles per category and month."""
    data = DataFolder(spark, data_dir)
    return sales.order_value_quantiles(data.orders(), data.catalog())


def top_products_per_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue per region and month, with their prior-month rank."""
    data = DataFolder(spark, data_dir)
    return products.top_products_per_region_month(data.orders(), data.catalog())


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's units sold, revenue and ABC class."""
    return products.classify_products_abc(DataFolder(spark, data_dir).orders())


def price_against_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of discounts from list price per category and month."""
    data = DataFolder(spark, data_dir)
    return products.compare_to_list_price(data.orders(), data.catalog())


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most frequently bought with each product."""
    return baskets.find_frequently_bought_together(DataFolder(spark, data_dir).orders())


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets in customers' same-day purchases."""
    return baskets.find_frequent_itemsets(DataFolder(spark, data_dir).orders())


def customer_recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's five most recent orders."""
    return customers.get_recent_orders(DataFolder(spark, data_dir).orders())


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's sequence number in its customer's order history."""
    return customers.order_sequence(DataFolder(spark, data_dir).orders())


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for cohorts defined by month of first purchase."""
    return customers.cohort_retention(DataFolder(spark, data_dir).orders())


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer's recency, frequency and monetary value from 1 to 5."""
    return customers.rfm_scores(DataFolder(spark, data_dir).orders())


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer IDs that share orders into identity groups."""
    return customers.resolve_customer_identities(DataFolder(spark, data_dir).staged())


def identity_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime value per resolved identity, across all of its customer IDs."""
    return customers.identity_lifetime_value(DataFolder(spark, data_dir).staged())


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing 1-, 7- and 30-day active customers per region from stored daily sketches."""
    data = DataFolder(spark, data_dir)
    table = Table(spark, create_scratch_dir(spark, "customer-summaries"))
    sketches = materialize(activity.build_daily_sketches(data.orders()), table)
    return activity.count_trailing_active_customers(sketches)
