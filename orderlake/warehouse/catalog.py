"""Query the staging, curated and mart tables by name with Spark SQL."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from orderlake.warehouse.layers import (
    CURATED_TABLES,
    MART_TABLES,
    STAGING_TABLES,
    Staging,
    Warehouse,
)
from orderlake.warehouse.merge import union_sources

_LAYERS = {"staging": STAGING_TABLES, "curated": CURATED_TABLES, "marts": MART_TABLES}


def register_views(staging: Staging, warehouse: Warehouse) -> None:
    """Register temp views for the current staging snapshots and the latest release."""
    tables = dict(zip(STAGING_TABLES, staging.read().values(), strict=True))
    # Staging can be queried before the first refresh.
    with suppress(FileNotFoundError):
        tables |= warehouse.latest()
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def run_sql(statement: str, staging: Staging, warehouse: Warehouse) -> DataFrame:
    """Run a SQL query against the latest committed staging, curated and mart tables."""
    register_views(staging, warehouse)
    return staging.batch.spark.sql(statement)


def build_data_dictionary(spark: SparkSession) -> DataFrame:
    """List each column of the :func:`register_views` views with its type and non-null count."""

    def profile_table(layer: str, name: str) -> DataFrame:
        df = spark.table(name)
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                lit(position).alias("position"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count(column).alias("filled_rows"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, 1)
        ]
        return df.agg(array(column_stats).alias("columns")).select(
            lit(layer).alias("layer"), lit(name).alias("table_name"), inline("columns")
        )

    return union_sources(
        *(profile_table(layer, name) for layer in _LAYERS for name in _LAYERS[layer])
    )
