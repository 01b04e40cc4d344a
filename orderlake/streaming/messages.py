"""Materialized views of the raw message stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    sha2,
    struct,
    timestamp_micros,
    unhex,
    when,
)

from orderlake.functions.rules import is_non_empty, most_frequent
from orderlake.functions.times import HOUR, period_index
from orderlake.lanes.events import is_valid, judge_events, filter_valid_events
from orderlake.operators.projection import repartition_small_scan
from orderlake.operators.ranking import top_n_per_key
from orderlake.schema import BINARY, TIMESTAMP, LONG, STRING, TOTAL, nullable_schema
from orderlake.sinks.keyed import KeyedTable, build_totals_table
from orderlake.sinks.tables import Step
from orderlake.streaming.batches import LiveView

_STATE_COLUMNS = ("customer_id", "product_id", "order_status", "order_total", "region")
_CURRENT_ORDER_SCHEMA = nullable_schema(
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    order_status=STRING,
    order_total=TOTAL,
    region=STRING,
    first_event_at=TIMESTAMP,
    last_event_at=TIMESTAMP,
    deliveries=LONG,
    publish_time=TIMESTAMP,
    message_id=LONG,
)
_DISTINCT_EVENT_SCHEMA = nullable_schema(
    message_id=LONG,
    event_id=STRING,
    publish_time=TIMESTAMP,
    order_id=STRING,
    order_status=STRING,
    order_total=TOTAL,
    event_at=TIMESTAMP,
    digest=BINARY,
)
_VERDICT_COUNT_SCHEMA = nullable_schema(
    hour_start=TIMESTAMP, verdict=STRING, messages=LONG
)


class CurrentOrders(LiveView):
    """The latest state of each order by event time, so late events cannot overwrite newer ones."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.orders = KeyedTable(
            spark, f"{folder}/orders", _CURRENT_ORDER_SCHEMA, _aggregate_order_state
        )

    def update(self, batch: DataFrame, step: Step) -> None:
        events = filter_valid_events(repartition_small_scan(batch)).filter(
            is_non_empty("order_id")
        )
        time_columns = dict.fromkeys(
            ("first_event_at", "last_event_at"), col("updated_at")
        )
        self.orders.upsert(
            events.withColumns({**time_columns, "deliveries": lit(1)}), step
        )

    def read(self) -> DataFrame:
        return self.orders.read().drop("publish_time", "message_id")


class DistinctEvents(LiveView):
    """Business events deduplicated over the full history, keeping the earliest message of each.

    The deduplication key is ``event_id``, or a hash of the payload if the id is missing.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.events = KeyedTable(
            spark, f"{folder}/events", _DISTINCT_EVENT_SCHEMA, _deduplicate_events
        )

    def update(self, batch: DataFrame, step: Step) -> None:
        digest = when(col("event_id").isNull(), unhex(sha2("payload", 256)))
        events = (
            filter_valid_events(repartition_small_scan(batch), "event_id")
            .withColumn("event_id", nullif("event_id", lit("")))
            .withColumns({"digest": digest, "event_at": col("updated_at")})
        )
        self.events.upsert(events, step)

    def read(self) -> DataFrame:
        return self.events.read().drop("digest")


class RejectRate(LiveView):
    """The fraction of invalid messages per publish hour, with an alert to flag a broken producer."""

    def __init__(
        self, spark: SparkSession, folder: str, least: int = 3, percent: int = 20
    ):
        """Alert on hours with ``least`` or more rejections and a reject rate above ``percent``."""
        super().__init__(folder)
        self.counts = build_totals_table(
            spark, f"{folder}/counts", _VERDICT_COUNT_SCHEMA, ["messages"]
        )
        self.least = least
        self.percent = percent

    def update(self, batch: DataFrame, step: Step) -> None:
        hour_start = timestamp_micros(period_index("publish_time", HOUR) * HOUR)
        validation_results = judge_events(repartition_small_scan(batch)).select(
            hour_start, "verdict", lit(1)
        )
        self.counts.upsert(validation_results.toDF(*_VERDICT_COUNT_SCHEMA.names), step)

    def read(self) -> DataFrame:
        message_count = F.sum("messages")
        rejected_count = F.sum(when(is_valid(), 0).otherwise(col("messages")))
        should_alert = (rejected_count >= self.least) & (
            rejected_count * 100 > message_count * self.percent
        )
        return (
            self.counts.read()
            .groupBy("hour_start")
            .agg(
                message_count.alias("messages"),
                rejected_count.alias("rejected"),
                (rejected_count / message_count).alias("reject_rate"),
                most_frequent("verdict", "messages", among=~is_valid()).alias(
                    "top_verdict"
                ),
                should_alert.alias("alert"),
            )
        )


def _aggregate_order_state(events: DataFrame) -> DataFrame:
    latest = F.max(
        struct("last_event_at", "publish_time", "message_id", *_STATE_COLUMNS)
    )
    return (
        events.groupBy("order_id")
        .agg(
            latest.alias("latest"),
            F.min("first_event_at").alias("first_event_at"),
            F.sum("deliveries").alias("deliveries"),
        )
        .select("order_id", "latest.*", "first_event_at", "deliveries")
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    earliest_events = top_n_per_key(
        events, ["event_id", "digest"], ["publish_time", "message_id"], 1
    )
    return earliest_events.drop("position")
