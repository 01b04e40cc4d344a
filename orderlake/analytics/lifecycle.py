"""Order lifecycle analytics, built from the staged versions that the merge discards."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    date_add,
    date_sub,
    datediff,
    desc_nulls_last,
    greatest,
    inline,
    lit,
    struct,
    timestamp_micros,
    transform,
    unix_micros,
    when,
)

from orderlake.functions.rules import (
    to_amount,
    is_non_empty,
    is_placement,
    is_resolution,
)
from orderlake.functions.times import (
    HOUR,
    date_range,
    elapsed_micros,
    month_start,
    utc_date,
)
from orderlake.operators.joins import lookup_join
from orderlake.operators.quantiles import exact_quantiles
from orderlake.operators.ranking import max_row_per_key, top_n_per_key
from orderlake.operators.sequences import OrderedGroups
from orderlake.schema import DELIVERED, SHIPPED


def status_history(staged: DataFrame) -> DataFrame:
    """Build an SCD Type 2 status history per order. The current version has a null ``valid_to``.

    When rows conflict at the same ``updated_at``, the last ingested row takes precedence.
    """
    valid_rows = staged.filter(is_non_empty("order_id")).dropna(
        subset=["updated_at", "order_status"]
    )
    statuses = max_row_per_key(
        valid_rows, ["order_id", "updated_at"], ["ingested_at", "order_status"]
    )
    statuses = statuses.select("order_id", "order_status", "updated_at")
    return (
        OrderedGroups.of(statuses, ["order_id"], ["updated_at"], like=staged)
        .changes_of("order_status")
        .running(
            totals={"version_no": lit(1)}, following={"valid_to": col("updated_at")}
        )
        .to_frame()
        .withColumnRenamed("updated_at", "valid_from")
        .select("order_id", "version_no", "order_status", "valid_from", "valid_to")
    )


def status_transitions(events: DataFrame) -> DataFrame:
    """Compute the frequency and mean duration of each status transition.

    An order's last status has a null ``to_status``.
    """
    sort_keys = ["updated_at", "order_status"]
    distinct_events = (
        events.filter(is_non_empty("order_id"))
        .select("order_id", *sort_keys)
        .distinct()
    )
    transitions = (
        OrderedGroups.of(distinct_events, ["order_id"], sort_keys, like=events)
        .changes_of("order_status")
        .running(
            following={"to_status": col("order_status"), "moved_at": col("updated_at")}
        )
        .to_frame()
        .groupBy(col("order_status").alias("from_status"), "to_status")
        .agg(
            count("*").alias("moves"),
            (avg(elapsed_micros("updated_at", "moved_at")) / HOUR).alias("mean_hours"),
        )
    )
    share = col("moves") / F.sum("moves").over(Window.partitionBy("from_status"))
    return transitions.select(
        "from_status", "to_status", "moves", share.alias("share"), "mean_hours"
    )


def fulfilment_times(events: DataFrame) -> DataFrame:
    """Compute exact median and 90th-percentile hours from placement to shipment and to delivery.

    Orders are attributed to the region and month of their first placement.
    """
    events = events.filter(is_non_empty("order_id"))
    first_placements = top_n_per_key(
        events.filter(is_placement()),
        ["order_id"],
        ["updated_at", desc_nulls_last("region")],
        1,
    )
    placements = first_placements.select(
        "order_id", "region", col("updated_at").alias("placed_at")
    )
    milestones = events.filter(col("order_status").isin(SHIPPED, DELIVERED)).select(
        "order_id", col("order_status").alias("milestone"), "updated_at"
    )
    durations = (
        lookup_join(milestones, placements, ["order_id"])
        .filter(col("updated_at") >= col("placed_at"))
        .withColumn("placed_month", month_start(utc_date("placed_at")))
        .groupBy("order_id", "region", "placed_month", "milestone")
        .agg(F.min(elapsed_micros("placed_at", "updated_at")).alias("duration"))
    )
    probabilities = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
    return (
        exact_quantiles(
            durations,
            ["region", "placed_month", "milestone"],
            "duration",
            probabilities,
        )
        .withColumns({name: col(name) / HOUR for name in probabilities})
        .withColumnRenamed("size", "orders")
    )


def open_backlog(events: DataFrame) -> DataFrame:
    """Compute the count, value and maximum age of orders awaiting shipment, per day and region.

    Totals are running sums of backlog entries and exits, so an order that stays open for years is
    no more expensive to process than any other.
    """
    # Each date is generated once, by the oldest interval open on that date.
    interval_window = Window.partitionBy("region").orderBy("placed_on", "left_on")
    covered_until = F.max("left_on").over(
        interval_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    uncovered_dates = date_range(
        greatest("placed_on", "covered"), date_sub("left_on", 1)
    )

    def build_delta(day: Column, sign: int) -> Column:
        return struct(day.alias("backlog_date"), lit(sign).alias("sign"))

    deltas = array(build_delta(col("placed_on"), 1), build_delta(col("left_on"), -1))
    date_spine = transform(uncovered_dates, lambda day: build_delta(day, 0))
    sign = col("sign")
    running_window = Window.partitionBy("region").orderBy("backlog_date")
    return (
        _aggregate_backlog_intervals(events)
        .withColumn("covered", covered_until)
        .select("*", inline(coalesce(concat(deltas, date_spine), deltas)))
        .groupBy("backlog_date", "region")
        .agg(
            *(F.sum(sign * col(name)).alias(name) for name in ("orders", "value")),
            F.min(when(sign == 0, col("placed_on"))).alias("oldest"),
        )
        .select(
            "backlog_date",
            "region",
            F.sum("orders").over(running_window).alias("open_orders"),
            to_amount(F.sum("value").over(running_window)).alias("open_value"),
            datediff("backlog_date", "oldest").alias("oldest_days"),
        )
        .filter(col("open_orders") > 0)
    )


def _aggregate_backlog_intervals(events: DataFrame) -> DataFrame:
    """Aggregate order count and value by region, placement date and backlog exit date."""
    # Negate the timestamp so a single max() finds the earliest placement and breaks ties.
    placement = struct(
        (-unix_micros("updated_at")).alias("age"), "region", "order_total"
    )
    orders = (
        events.filter(is_non_empty("order_id"))
        .groupBy("order_id")
        .agg(
            F.max(when(is_placement(), placement)).alias("placement"),
            F.min(when(is_resolution(), col("updated_at"))).alias("resolved_at"),
        )
    )
    last_event_date = (
        events.filter(is_non_empty("order_id"))
        .agg(utc_date(F.max("updated_at")))
        .scalar()
    )
    return (
        orders.groupBy(
            "placement.region",
            utc_date(timestamp_micros(-col("placement.age"))).alias("placed_on"),
            utc_date("resolved_at").alias("left_on"),
        )
        .agg(count("*").alias("orders"), F.sum("placement.order_total").alias("value"))
        .withColumn("left_on", coalesce("left_on", date_add(last_event_date, 1)))
        .filter(col("placed_on") < col("left_on"))
    )
