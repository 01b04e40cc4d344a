"""Serving table for point lookups of a customer's latest order on a given day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    current_timestamp,
    least,
    lit,
    struct,
    zeroifnull,
)

from orderlake.operators.ranking import max_row_per_key, with_tiebreakers
from orderlake.schema import TIMESTAMP, LONG, STAGED_COLUMNS, STRING, nullable_schema
from orderlake.session import checkpoint_to_storage
from orderlake.sinks.keyed import KeyedTable
from orderlake.sinks.tables import Step

SERVING_COLUMNS = (
    "row_key",
    "order_id",
    "product_id",
    "order_total",
    "status",
    "region",
)

# These fields select the row retained for each key; ``seen_until`` is the key's ingestion watermark.
_PRECEDENCE_FIELDS = {"publish_time": TIMESTAMP, "message_id": LONG, "backfills": LONG}
_STORAGE_SCHEMA = nullable_schema(
    **dict.fromkeys(SERVING_COLUMNS, STRING), **_PRECEDENCE_FIELDS, seen_until=TIMESTAMP
)
_INGEST_ORDERING = with_tiebreakers(
    ("ingested_at", "updated_at", "order_id"), STAGED_COLUMNS
)


def with_row_key(orders: DataFrame) -> DataFrame:
    """Add the lookup key ``customer_id#order_date``, dropping orders with a null customer ID."""
    row_key = concat("customer_id", lit("#"), col("order_date").cast("string"))
    return orders.filter(col("customer_id").isNotNull()).withColumn("row_key", row_key)


def to_serving_rows(keyed_orders: DataFrame) -> DataFrame:
    """Populate the serving table's five string value columns from keyed orders."""
    columns = {
        "order_total": col("order_total").cast("string"),
        "status": col("order_status"),
    }
    return keyed_orders.withColumns(columns)


class ServingTable:
    """A table with one row per customer and day, taken from the latest published message.

    The key excludes the order ID, so a customer's orders on the same day supersede each other.
    Files are sorted by key, which lets a lookup skip nearly all of them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, _STORAGE_SCHEMA, _get_latest_published)

    def upsert(self, events: DataFrame, step: Step | None = None) -> None:
        """Upsert newly staged valid events, which may be out of order or arbitrarily late."""
        tracking_columns = {"backfills": lit(0), "seen_until": current_timestamp()}
        self.table.upsert(
            to_serving_rows(with_row_key(events)).withColumns(tracking_columns), step
        )

    def backfill(self, staged_events: DataFrame) -> None:
        """Backfill events staged while serving was disabled, writing only new or changed keys.

        Staged rows have no publish time, so a staged row only replaces a row stored before it was
        ingested. It inherits that row's precedence, so any later message still supersedes it.
        """
        latest = to_serving_rows(
            max_row_per_key(with_row_key(staged_events), ["row_key"], _INGEST_ORDERING)
        )
        existing = self.table.read().select("row_key", struct("*").alias("old"))
        old = col("old")
        is_unchanged = least(
            *(col(name).eqNullSafe(old[name]) for name in SERVING_COLUMNS)
        )
        changes = (
            latest.join(existing, "row_key", "left")
            .filter(
                old.isNull() | (col("ingested_at") >= old.seen_until) & ~is_unchanged
            )
            .select(
                *SERVING_COLUMNS,
                "old.publish_time",
                "old.message_id",
                (zeroifnull(old.backfills) + 1).alias("backfills"),
                col("ingested_at").alias("seen_until"),
            )
        )
        if (
            not self.table.version()
            or not (changes := checkpoint_to_storage(changes)).isEmpty()
        ):
            self.table.append(changes)

    def read(self) -> DataFrame:
        return self.table.read().select(*SERVING_COLUMNS)

    def lookup(self, customer_id: str, order_date: date) -> DataFrame:
        matches_key = col("row_key") == f"{customer_id}#{order_date.isoformat()}"
        return self.table.read_keys(lambda rows: rows.filter(matches_key)).select(
            *SERVING_COLUMNS
        )


def _get_latest_published(rows: DataFrame) -> DataFrame:
    latest = F.max(struct(*_PRECEDENCE_FIELDS, *SERVING_COLUMNS[1:])).alias("last")
    latest_per_key = rows.groupBy("row_key").agg(
        latest, F.max("seen_until").alias("seen_until")
    )
    return latest_per_key.select("row_key", "last.*", "seen_until")
