"""Event stream audits for schema drift, late-arriving data and missing events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from orderlake.functions.json_text import decode_utf8, with_member_types
from orderlake.functions.rules import is_non_empty, sum_amount
from orderlake.functions.times import HOUR, elapsed_micros, period_index
from orderlake.operators.joins import lookup_join
from orderlake.operators.projection import with_columns_evaluated_once
from orderlake.schema import DELIVERED, PLACED, SHIPPED, STREAMING
from orderlake.session import checkpoint_to_storage
from orderlake.warehouse.merge import Lanes, with_lane


def detect_event_schema_drift(messages: DataFrame) -> DataFrame:
    """Report each top-level key and value type, with its message share and first/last seen times.

    Redeliveries are deduplicated, and payloads that are not a single JSON object are skipped.
    Messages are pre-aggregated by schema, since there are far fewer schemas than messages.
    """
    parsed = with_member_types(messages, decode_utf8(col("payload")))
    parsed = with_columns_evaluated_once(parsed, shape=col("shape"))
    schemas = checkpoint_to_storage(
        parsed.filter(col("shape").isNotNull())
        .select("message_id", "publish_time", "shape")
        .distinct()
        .groupBy("shape")
        .agg(
            count("*").alias("messages"),
            F.min("publish_time").alias("first_seen"),
            F.max("publish_time").alias("last_seen"),
            F.min("message_id").alias("shape_id"),
        )
    )
    last_type_per_key = (
        schemas.select("*", posexplode("shape").alias("place", "member"))
        .groupBy("shape_id", "messages", "first_seen", "last_seen", "member.key_name")
        .agg(max_by("member.value_type", "place").alias("value_type"))
    )
    total_messages = schemas.agg(F.sum("messages")).scalar()
    return (
        last_type_per_key.groupBy("key_name", "value_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("share", col("messages") / total_messages)
        .select(
            "key_name", "value_type", "messages", "share", "first_seen", "last_seen"
        )
    )


def estimate_watermark_drops(
    lanes: Lanes, delay_hours: Sequence[int] = (1, 6, 24, 72, 168, 720)
) -> DataFrame:
    """Estimate how many rows would be dropped as late, per lane and watermark delay.

    Assumes an hourly consumer whose watermark is the maximum event time seen in earlier hours minus
    the delay. A single future-dated row can therefore cause many on-time rows to be dropped.
    """
    staged = with_lane(lanes).withColumn("hour", period_index("ingested_at", HOUR))
    preceding_window = (
        Window.partitionBy("lane")
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hourly_max = staged.groupBy("lane", "hour").agg(F.max("updated_at").alias("seen"))
    running_max = checkpoint_to_storage(
        hourly_max.withColumn("seen", F.max("seen").over(preceding_window))
    )
    is_dropped = col("hours_behind") > col("delay_hours")
    return (
        lookup_join(staged, running_max, ["lane", "hour"])
        .groupBy(
            "lane",
            ceil(elapsed_micros("updated_at", "seen") / HOUR).alias("hours_behind"),
        )
        .agg(count("*").alias("rows"), F.sum("order_total").alias("total"))
        .withColumn("delay_hours", explode(lit(list(delay_hours))))
        .groupBy("lane", "delay_hours")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(when(is_dropped, col("rows")).otherwise(0)).alias("dropped_rows"),
            sum_amount(when(is_dropped, col("total"))).alias("dropped_total"),
        )
    )


def find_missing_events(lanes: Lanes) -> DataFrame:
    """Find missing events implied by an order's other events, to request from the producer.

    Any event implies a placement, and a delivery implies a shipment. ``known_elsewhere`` indicates
    whether another lane has a record of the order in that status.
    """
    status = col("order_status")
    is_streaming = col("lane") == STREAMING
    implied_by = {PLACED: is_streaming, SHIPPED: is_streaming & (status == DELIVERED)}
    status_checks = (
        struct(
            lit(expected_status).alias("lost_status"),
            (count_if(~is_streaming & (status == expected_status)) > 0).alias(
                "known_elsewhere"
            ),
            F.min(when(condition, col("updated_at"))).alias("due_before"),
            (count_if(is_streaming & (status == expected_status)) > 0).alias("came"),
        )
        for expected_status, condition in implied_by.items()
    )
    return (
        with_lane(lanes)
        .filter(is_non_empty("order_id"))
        .groupBy("order_id")
        .agg(array(*status_checks).alias("steps"))
        .select("order_id", inline("steps"))
        .filter(col("due_before").isNotNull() & ~col("came"))
        .drop("came")
    )
