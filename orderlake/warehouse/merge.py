"""Merge the three ingestion lanes and deduplicate to one row per order."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from orderlake.operators.ranking import max_row_per_key, with_tiebreakers
from orderlake.schema import STAGED_COLUMNS

# Staged DataFrames keyed by lane name.
Lanes = Mapping[str, DataFrame]

_TIE_BREAKERS = ("product_id", "quantity", "order_status")
INGEST_ORDERING = with_tiebreakers(
    ("ingested_at", "updated_at", *_TIE_BREAKERS), STAGED_COLUMNS[1:]
)
UPDATE_ORDERING = with_tiebreakers(
    ("updated_at", "ingested_at", *_TIE_BREAKERS), STAGED_COLUMNS[1:]
)


def union_sources(*sources: DataFrame) -> DataFrame:
    """Union the inputs by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, sources)


def with_lane(lanes: Lanes) -> DataFrame:
    """Union all staged rows, adding a ``lane`` column that identifies their source."""
    return union_sources(
        *(df.withColumn("lane", lit(lane)) for lane, df in lanes.items())
    )


def latest_by_ingest(staged: DataFrame) -> DataFrame:
    """Return the last ingested row per order, even if another has a later ``updated_at``.

    No lane has priority, and all rows with a null ``order_id`` are treated as one order.
    """
    return max_row_per_key(staged, ["order_id"], INGEST_ORDERING)


def merge_lanes(lanes: Lanes) -> DataFrame:
    """Union and deduplicate all lanes into the master order table."""
    return latest_by_ingest(union_sources(*lanes.values()))


def source_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each source table, including 0 for empty tables."""
    counts = (
        df.agg(lit(source).alias("source"), count("*").alias("order_count"))
        for source, df in tables.items()
    )
    return union_sources(*counts)
