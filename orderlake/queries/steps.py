"""Individual lane and warehouse transformations, exposed for inspecting intermediate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.lanes import events, snapshot, uploads
from orderlake.queries.data_folder import DataFolder
from orderlake.schema import REQUIRED_EVENT_FIELDS
from orderlake.warehouse import sales, star


def filter_snapshot_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the database rows that pass the data quality checks."""
    return snapshot.filter_snapshot_quality(DataFolder(spark, data_dir).extract())


def latest_by_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each order in the database extract."""
    return snapshot.get_latest_orders(filter_snapshot_quality(spark, data_dir))


def decode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's required fields and coerce numeric ones, yielding null on failure."""
    fields = {name: col("event")[name] for name in REQUIRED_EVENT_FIELDS}
    fields["quantity"] = events.coerce_quantity(fields["quantity"])
    fields["unit_price"] = events.coerce_price(fields["unit_price"])
    decoded = events.decode_events(DataFolder(spark, data_dir).messages())
    return decoded.withColumns(fields).select("message_id", *REQUIRED_EVENT_FIELDS)


def check_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's file-level errors, detected before record validation."""
    files = uploads.check_headers(DataFolder(spark, data_dir).objects())
    return files.select("object_id", "object_name", "file_fault", "missing")


def union_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the three staging tables, which is the input to the merge."""
    return DataFolder(spark, data_dir).staged()


def exclude_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged orders that count as sales, excluding cancellations."""
    return sales.exclude_cancelled(DataFolder(spark, data_dir).orders())


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold and revenue per product."""
    return sales.product_revenue(DataFolder(spark, data_dir).orders())


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension of the star schema."""
    return star.dim_customer(
        sales.customer_lifetime_value(DataFolder(spark, data_dir).orders())
    )
