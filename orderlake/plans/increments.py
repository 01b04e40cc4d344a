"""Incremental updates of the merged orders and daily sales."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, struct, when, zeroifnull

from orderlake.operators.joins import null_safe_join, filter_by_keys
from orderlake.schema import (
    AMOUNT,
    DATE,
    TIMESTAMP,
    INT,
    LONG,
    STRING,
    TOTAL,
    nullable_schema,
)
from orderlake.sinks.keyed import KeyedTable
from orderlake.sinks.tables import Step, Table
from orderlake.warehouse.incremental import (
    DAY_AND_REGION,
    get_order_changes,
    compute_sales_deltas,
    build_sales_table,
)
from orderlake.warehouse.merge import union_sources
from orderlake.warehouse.sales import SALES_MEASURES

_JOB_NAME = "increments"

_ORDER_CHANGE_SCHEMA = nullable_schema(
    increment=INT,
    order_id=STRING,
    change=STRING,
    order_status=STRING,
    order_total=TOTAL,
    source=STRING,
    ingested_at=TIMESTAMP,
    previous_status=STRING,
    previous_total=TOTAL,
)
_RESTATEMENT_SCHEMA = nullable_schema(
    increment=INT,
    order_date=DATE,
    region=STRING,
    old_order_count=LONG,
    new_order_count=LONG,
    old_units=LONG,
    new_units=LONG,
    old_revenue=AMOUNT,
    new_revenue=AMOUNT,
)


class ChangeConsumer(Protocol):
    def follow(self, orders: KeyedTable, step: Step) -> None:
        """Idempotently apply the changes ``step`` made to ``orders``. Step 0 is the initial load."""


class ChangeFeed:
    """A change log with each order's before and after state, one row per increment and order."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = Table(spark, path, _ORDER_CHANGE_SCHEMA)

    def follow(self, orders: KeyedTable, step: Step) -> None:
        if step.number == 0 or self.log.has(step):
            return
        changes = get_order_changes(orders, step).select(
            lit(step.number).alias("increment"),
            "order_id",
            when(col("before").isNull(), "insert").otherwise("update").alias("change"),
            "after.*",
            col("before.order_status").alias("previous_status"),
            col("before.order_total").alias("previous_total"),
        )
        self.log.append(changes, step)


class RestatedSales:
    """Daily sales by region, with a log of the old and new totals of each changed group."""

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = build_sales_table(
            spark, f"{folder}/daily_sales_by_region", DAY_AND_REGION
        )
        self.log = Table(spark, f"{folder}/restatements", _RESTATEMENT_SCHEMA)

    def follow(self, orders: KeyedTable, step: Step) -> None:
        if not self.totals.has(step):
            self.totals.append(
                compute_sales_deltas(get_order_changes(orders, step), DAY_AND_REGION),
                step,
            )
        if step.number == 0 or self.log.has(step):
            return
        deltas = self.totals.rows_of(step)
        previous_version = self.totals.version_before(step)
        old_totals = self.totals.read_keys(
            lambda df: filter_by_keys(df, deltas, "order_date"), previous_version
        )
        old_totals = old_totals.select(
            *DAY_AND_REGION, struct(*SALES_MEASURES).alias("old")
        )
        old_measures = {name: zeroifnull(col("old")[name]) for name in SALES_MEASURES}
        restated = null_safe_join(deltas, old_totals, DAY_AND_REGION, "left")
        restatement_cols = {
            "increment": lit(step.number),
            **{f"old_{name}": value for name, value in old_measures.items()},
            **{
                f"new_{name}": value + col(name) for name, value in old_measures.items()
            },
        }
        self.log.append(restated.withColumns(restatement_cols), step)


def merge_increment(
    staging: Sequence[Table],
    orders: KeyedTable,
    consumers: Sequence[ChangeConsumer] = (),
) -> None:
    """Upsert the rows committed to the staging tables since the last call into ``orders``.

    The first call performs the initial load. ``orders`` tracks the last merged version of each
    staging table, so a slow load is merged once it commits, regardless of its ingestion timestamps.
    Consumers left behind by an interrupted run catch up first.
    """

    def notify_consumers(step: Step) -> None:
        for consumer in consumers:
            consumer.follow(orders, step)

    last_step = orders.last_step(_JOB_NAME)
    if last_step:
        notify_consumers(last_step)
    merged_versions = last_step.position if last_step else [0] * len(staging)
    current_versions = [table.version() for table in staging]
    if current_versions != merged_versions:
        version_ranges = zip(staging, merged_versions, current_versions, strict=True)
        added_dfs = (
            table.added_by(range(old + 1, new + 1))
            for table, old, new in version_ranges
        )
        step = orders.next_step(_JOB_NAME)._replace(position=current_versions)
        orders.upsert(union_sources(*added_dfs), step)
        notify_consumers(step)
