"""Star schema for BI tools: an order-grain fact table with customer and product dimensions."""

from pyspark.sql import DataFrame

from orderlake.operators.joins import lookup_join
from orderlake.schema import PRODUCT_SCHEMA, STAGED_COLUMNS


def fact_orders(orders: DataFrame) -> DataFrame:
    """Build the fact table from all merged orders, including cancelled ones."""
    return orders.select(*STAGED_COLUMNS)


def dim_customer(lifetime_values: DataFrame) -> DataFrame:
    return lifetime_values.select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        "order_count",
        "lifetime_value",
    )


def dim_product(catalog: DataFrame) -> DataFrame:
    """Build the product dimension. List price is descriptive only; revenue uses the price paid."""
    return catalog.select(*PRODUCT_SCHEMA.names)


def with_product_attributes(
    df: DataFrame, catalog: DataFrame, *attributes: str
) -> DataFrame:
    """Left join catalog columns on ``product_id``; they are null for unmatched products."""
    return lookup_join(
        df, catalog.select("product_id", *attributes), ["product_id"], "left"
    )


def join_dimensions(
    facts: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Left join the customer and product dimensions, keeping one row per fact."""
    with_customer = lookup_join(facts, customers, ["customer_id"], "left")
    return lookup_join(with_customer, products, ["product_id"], "left")
