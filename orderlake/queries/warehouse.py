"""Queries that rebuild the curated and mart tables from staging and read back the results."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.audits.marts import run_release_checks
from orderlake.plans import refresh
from orderlake.queries.data_folder import DataFolder
from orderlake.session import create_scratch_dir
from orderlake.sinks.tables import Table, materialize
from orderlake.warehouse import catalog, merge, sales, star
from orderlake.warehouse.layers import Staging, Warehouse


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each staging table to verify that every ingestion lane has landed data."""
    tables = DataFolder(spark, data_dir).lanes().values()
    return merge.source_row_counts(dict(zip(Staging._fields, tables, strict=True)))


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested record for each order across all lanes."""
    return _materialize_to_scratch(DataFolder(spark, data_dir).orders())


def daily_sales_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, units and revenue by day and region."""
    return _materialize_to_scratch(
        sales.daily_sales_by_region(DataFolder(spark, data_dir).orders())
    )


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue."""
    return _materialize_to_scratch(
        sales.top_products_by_revenue(DataFolder(spark, data_dir).orders())
    )


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order count, units, revenue, and first and last order dates."""
    return _materialize_to_scratch(
        sales.customer_lifetime_value(DataFolder(spark, data_dir).orders())
    )


def agg_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, units and revenue by day."""
    return _materialize_to_scratch(
        sales.agg_daily_sales(DataFolder(spark, data_dir).orders())
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh and return control totals for all eight tables."""
    return refresh.control_totals(_rebuild_tables(DataFolder(spark, data_dir)))


def check_warehouse_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the tables and check that keys are unique and aggregates reconcile with the facts."""
    return run_release_checks(_rebuild_tables(DataFolder(spark, data_dir)))


def publish_sql_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all eleven tables as SQL views and return their data dictionary."""
    data = DataFolder(spark, data_dir)
    root = create_scratch_dir(spark, "catalog")
    staging = data.seed(Staging.at(spark, f"{root}/staging"))
    warehouse = Warehouse.at(spark, root)
    refresh.refresh_warehouse(staging.read(), data.catalog(), warehouse)
    catalog.register_views(staging, warehouse)
    return catalog.build_data_dictionary(spark)


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the facts joined to the customer and product dimensions."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse.at(spark, create_scratch_dir(spark, "warehouse"))
    tables = warehouse.read(
        refresh.build_star_schema(data.orders(), data.catalog(), warehouse)
    )
    facts = star.join_dimensions(*(tables[name] for name in refresh.STAR_TABLES))
    return facts.select(
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "region",
        "order_status",
        "quantity",
        "order_total",
        *tables["dim_customer"].drop("customer_id").columns,
        *tables["dim_product"].drop("product_id").columns,
    )


def _rebuild_tables(data: DataFolder) -> dict[str, DataFrame]:
    warehouse = Warehouse.at(data.spark, create_scratch_dir(data.spark, "warehouse"))
    return warehouse.read(
        refresh.refresh_warehouse(data.lanes(), data.catalog(), warehouse)
    )


def _materialize_to_scratch(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    return materialize(rows, Table(spark, create_scratch_dir(spark, "table")))
