"""Data quality audits for the serving table, the star schema and the regional reports."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    first,
    lit,
    lower,
    stack,
    struct,
    when,
)

from orderlake.functions.rules import (
    first_matching_rule,
    is_non_empty,
    is_sale,
    strip_blanks,
    sum_amount,
)
from orderlake.functions.times import month_start
from orderlake.operators.totals import net_totals
from orderlake.warehouse import sales, star
from orderlake.warehouse.merge import INGEST_ORDERING, union_sources
from orderlake.warehouse.sales import aggregate_sales

# Primary key columns of each warehouse table.
_TABLE_KEYS = {
    "orders_enriched": ["order_id"],
    "fact_orders": ["order_id"],
    "dim_product": ["product_id"],
    "top_products_by_revenue": ["product_id"],
    "customer_lifetime_value": ["customer_id"],
    "dim_customer": ["customer_id"],
    "daily_sales_by_region": ["order_date", "region"],
    "agg_daily_sales": ["order_date"],
}


def find_serving_key_collisions(staged_events: DataFrame) -> DataFrame:
    """Count, per day, the orders that lookups miss because a serving key holds only one order."""
    orders_per_key = col("size")
    return (
        staged_events.filter(
            col("customer_id").isNotNull() & col("order_id").isNotNull()
        )
        .groupBy("order_date", "customer_id")
        .agg(count_distinct("order_id").alias("size"))
        .groupBy("order_date")
        .agg(
            F.count("*").alias("serving_keys"),
            count_if(orders_per_key > 1).alias("colliding_keys"),
            F.sum(orders_per_key - 1).alias("hidden_orders"),
            F.max(orders_per_key).alias("largest_key"),
        )
    )


def check_referential_integrity(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the unmatched fact and dimension ids that an inner join would drop.

    Facts and catalog are unioned and grouped by id instead of joined, to avoid skew on hot keys.
    """
    foreign_keys = stack(
        lit(2),
        *(lit("customer"), "customer_id", is_sale(col("order_status"))),
        *(lit("product"), "product_id", lit(False)),
    ).alias("dimension", "id_value", "listed")
    facts = orders.select(foreign_keys, "order_total", lit(True).alias("is_fact"))
    products = catalog.selectExpr(
        "'product' AS dimension", "product_id AS id_value", "true AS listed"
    )
    ids = (
        facts.unionByName(products, allowMissingColumns=True)
        .groupBy("dimension", "id_value")
        .agg(
            bool_or("listed").alias("listed"),
            F.count("is_fact").alias("orders"),
            sum_amount("order_total").alias("amount"),
        )
    )
    is_unmatched = ~col("listed") | col("id_value").isNull()
    violations = {
        "customer_missing": is_unmatched & (col("dimension") == "customer"),
        "product_missing": is_unmatched,
        "product_unused": col("orders") == 0,
    }
    return ids.select(
        first_matching_rule(violations).alias("problem"), "id_value", "orders", "amount"
    ).filter(col("problem").isNotNull())


def find_region_variants(orders: DataFrame) -> DataFrame:
    """Map each region spelling to its most frequent variant, ignoring case and padding."""
    variants = aggregate_sales(orders, "region").filter(col("region").isNotNull())
    normalized = lower(strip_blanks(col("region")))
    frequency_window = Window.partitionBy("folded").orderBy(
        desc("order_count"), "region"
    )
    canonical = when(col("folded") != "", first("region").over(frequency_window))
    return variants.withColumn("folded", normalized).select(
        "region", canonical.alias("canonical_region"), "order_count", "revenue"
    )


def order_date_drift(staged: DataFrame) -> DataFrame:
    """Aggregate sales by original order month and the month the warehouse reports them in.

    Each event overwrites the order date with its own date, so a delivery can move a sale out of
    the month in which it was placed.
    """
    orders = (
        staged.filter(is_non_empty("order_id"))
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("first_date"),
            F.max(struct(*INGEST_ORDERING)).alias("winner"),
        )
        .select("first_date", "winner.*")
    )
    first_month = month_start("first_date")
    reported_month = month_start("order_date")
    return aggregate_sales(
        orders, first_month.alias("first_month"), reported_month.alias("reported_month")
    )


def run_release_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run data quality checks on a warehouse release and count failing keys per table and check.

    Keys must be unique. Each aggregate table must reconcile with the fact table on every key and
    column, and the fact table must match the merged orders.
    """
    facts = tables["fact_orders"]
    customers = sales.customer_lifetime_value(facts)
    expected_tables = {
        "orders_enriched": facts,
        "daily_sales_by_region": sales.daily_sales_by_region(facts),
        "top_products_by_revenue": sales.top_products_by_revenue(facts),
        "customer_lifetime_value": customers,
        "dim_customer": star.dim_customer(customers),
        "agg_daily_sales": sales.agg_daily_sales(facts),
    }
    failing_keys = {
        (name, "unique_key"): tables[name].groupBy(*key).count().filter("count > 1")
        for name, key in _TABLE_KEYS.items()
    }
    for name, expected in expected_tables.items():
        signed_rows = union_sources(
            expected.withColumn("surplus", lit(-1)),
            tables[name].withColumn("surplus", lit(1)),
        )
        failing_keys[name, "agrees_with_facts"] = net_totals(signed_rows, ["surplus"])[
            _TABLE_KEYS[name]
        ].distinct()
    counts = (
        keys.agg(*map(lit, check), F.count("*")) for check, keys in failing_keys.items()
    )
    return union_sources(
        *(count.toDF("table_name", "check", "failing_keys") for count in counts)
    )
