"""Sales aggregates. All are built from merged orders, so a cancellation applies to every table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull

from orderlake.functions.rules import is_non_empty, is_sale, sum_amount

SALES_MEASURES = ("order_count", "units", "revenue")


def exclude_cancelled(orders: DataFrame) -> DataFrame:
    """Filter to orders whose status counts as a sale."""
    return orders.filter(is_sale(col("order_status")))


def filter_customer_sales(orders: DataFrame) -> DataFrame:
    """Filter to sales with the customer ID and order date required for customer history."""
    return exclude_cancelled(orders).filter(
        is_non_empty("customer_id") & isnotnull("order_date")
    )


def sales_measures() -> list[Column]:
    """Return the sales aggregate expressions. Revenue sums totals already rounded to cents."""
    return [
        count("*").alias("order_count"),
        F.sum("quantity").alias("units"),
        F.sum("order_total").alias("revenue"),
    ]


def summed_measures() -> list[Column]:
    """Return expressions that roll up pre-aggregated :func:`sales_measures` columns."""
    return [
        F.sum("order_count").alias("order_count"),
        F.sum("units").alias("units"),
        sum_amount("revenue").alias("revenue"),
    ]


def aggregate_sales(orders: DataFrame, *group_cols: Column | str) -> DataFrame:
    return exclude_cancelled(orders).groupBy(*group_cols).agg(*sales_measures())


def daily_sales_by_region(orders: DataFrame) -> DataFrame:
    return aggregate_sales(orders, "order_date", "region")


def agg_daily_sales(orders: DataFrame) -> DataFrame:
    return aggregate_sales(orders, "order_date")


def product_revenue(orders: DataFrame) -> DataFrame:
    return aggregate_sales(orders, "product_id").drop("order_count")


def select_top_products(products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top :func:`product_revenue` rows by revenue, breaking ties by lowest ID."""
    return products.orderBy(desc("revenue"), "product_id").limit(limit)


def top_products_by_revenue(orders: DataFrame, limit: int = 10) -> DataFrame:
    return select_top_products(product_revenue(orders), limit)


def customer_lifetime_value(orders: DataFrame) -> DataFrame:
    """Aggregate lifetime sales per customer, omitting customers with only cancelled orders."""
    return (
        exclude_cancelled(orders)
        .groupBy("customer_id")
        .agg(
            *sales_measures(),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
        .withColumnRenamed("revenue", "lifetime_value")
    )
