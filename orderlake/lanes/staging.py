"""Conform orders to the staging schema shared by all three ingest lanes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import current_timestamp, lit

from orderlake.schema import STAGED_COLUMNS, STAGED_ORDER_SCHEMA


def load_time(ingested_at: Column | None) -> Column:
    """Return ``ingested_at`` if given (for reproducible loads), otherwise the current timestamp."""
    return current_timestamp() if ingested_at is None else ingested_at


def add_lineage_columns(
    orders: DataFrame, source: str, ingested_at: Column | None = None
) -> DataFrame:
    """Add the source lane and ingestion timestamp to each order."""
    return orders.withColumns(
        {"source": lit(source), "ingested_at": load_time(ingested_at)}
    )


def conform_orders(orders: DataFrame) -> DataFrame:
    """Select and cast the 13 staging columns in schema order, dropping any others."""
    return orders.selectExpr(*STAGED_COLUMNS).to(STAGED_ORDER_SCHEMA)
