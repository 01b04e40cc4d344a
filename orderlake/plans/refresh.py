"""Full refresh of the curated and mart tables from staging."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from orderlake.schema import AMOUNT
from orderlake.session import run_in_parallel
from orderlake.warehouse import sales, star
from orderlake.warehouse.layers import DraftRelease, Warehouse
from orderlake.warehouse.merge import Lanes, merge_lanes, union_sources

STAR_TABLES = ("fact_orders", "dim_customer", "dim_product")

_MONEY_COLUMNS = ("order_total", "lifetime_value", "revenue")


def refresh_warehouse(sources: Lanes, catalog: DataFrame, warehouse: Warehouse) -> int:
    """Rebuild all eight tables from a single merge of the sources, and return the release number.

    Readers see the previous release until every table is written, so an interrupted run is safe.
    """

    def write_customer_tables() -> None:
        lifetime_values = draft.store(
            "customer_lifetime_value", sales.customer_lifetime_value(orders)
        )
        draft.store("dim_customer", star.dim_customer(lifetime_values))

    draft = DraftRelease(warehouse)
    orders = draft.store("orders_enriched", merge_lanes(sources))
    run_in_parallel(
        catalog.sparkSession,
        write_customer_tables,
        lambda: draft.store("fact_orders", star.fact_orders(orders)),
        lambda: draft.store(
            "daily_sales_by_region", sales.daily_sales_by_region(orders)
        ),
        lambda: draft.store(
            "top_products_by_revenue", sales.top_products_by_revenue(orders)
        ),
        lambda: draft.store("agg_daily_sales", sales.agg_daily_sales(orders)),
        lambda: draft.store("dim_product", star.dim_product(catalog)),
    )
    return draft.publish()


def build_star_schema(
    orders: DataFrame, catalog: DataFrame, warehouse: Warehouse
) -> int:
    """Publish a release containing only the fact table and its two dimensions."""

    def write_facts_and_customers() -> None:
        facts = draft.store("fact_orders", star.fact_orders(orders))
        draft.store(
            "dim_customer", star.dim_customer(sales.customer_lifetime_value(facts))
        )

    draft = DraftRelease(warehouse)
    run_in_parallel(
        catalog.sparkSession,
        write_facts_and_customers,
        lambda: draft.store("dim_product", star.dim_product(catalog)),
    )
    return draft.publish()


def refresh_daily_sales(sources: Lanes, warehouse: Warehouse) -> int:
    """Publish a release containing only the merged orders and their daily sales by region."""
    draft = DraftRelease(warehouse)
    orders = draft.store("orders_enriched", merge_lanes(sources))
    draft.store("daily_sales_by_region", sales.daily_sales_by_region(orders))
    return draft.publish()


def control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and the sum of its monetary column, if it has one."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        amount_sums = [
            F.sum(df[column].cast(AMOUNT))
            for column in _MONEY_COLUMNS
            if column in df.columns
        ]
        return df.agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            (amount_sums[0] if amount_sums else lit(None)).cast(AMOUNT).alias("amount"),
        )

    return union_sources(*(compute_totals(name, df) for name, df in tables.items()))
