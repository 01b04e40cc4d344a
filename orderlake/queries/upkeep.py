"""Maintenance jobs: incremental loads, backfills, compaction, pruning and customer erasure."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.audits.mentions import find_mentions
from orderlake.lanes.events import is_valid, judge_events
from orderlake.plans import erasure, recovery, upkeep
from orderlake.plans.events import dead_letter_table
from orderlake.plans.increments import (
    ChangeFeed,
    ChangeConsumer,
    RestatedSales,
    merge_increment,
)
from orderlake.plans.platform import Platform
from orderlake.plans.refresh import control_totals, refresh_warehouse
from orderlake.queries.data_folder import STAGED_TABLES, DataFolder
from orderlake.schema import STREAMING
from orderlake.session import run_in_parallel, checkpoint_to_storage, create_scratch_dir
from orderlake.sinks.serving import ServingTable
from orderlake.sinks.tables import Table
from orderlake.warehouse.incremental import build_merged_orders_table
from orderlake.warehouse.layers import Staging, staging_table, upload_staging_table

# Ingestion-time cutoffs of the previous incremental runs.
EARLIER_RUNS = (datetime(2025, 10, 20, tzinfo=UTC), datetime(2025, 10, 26, tzinfo=UTC))

_RECOVERED_COLUMNS = ("customer_id", "product_id", "quantity", "order_total", "region")


def merge_orders_incremental(
    spark: SparkSession, data_dir: str, earlier_runs: Sequence[datetime] = EARLIER_RUNS
) -> DataFrame:
    """Upsert successive staging increments into the merged orders and return the change feed."""
    feed = ChangeFeed(spark, create_scratch_dir(spark, "change-feed"))
    _merge_increments(DataFolder(spark, data_dir), feed, earlier_runs)
    return feed.log.read()


def refresh_sales_incremental(
    spark: SparkSession, data_dir: str, last_run: datetime = EARLIER_RUNS[-1]
) -> DataFrame:
    """Return old and new totals for each day and region changed by loads since the last run."""
    sales = RestatedSales(spark, create_scratch_dir(spark, "sales"))
    _merge_increments(DataFolder(spark, data_dir), sales, [last_run])
    return sales.log.read().drop("increment")


def backfill_missing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing events from event files and return them with their source file and line."""
    data = DataFolder(spark, data_dir)
    staging = staging_table(spark, create_scratch_dir(spark, "streaming-staging"))
    recovered = recovery.backfill_missing_events(
        data.event_lines(), data.messages(), staging
    )
    return recovered.select(
        *recovery.EVENT_DEDUP_KEYS,
        *_RECOVERED_COLUMNS,
        "order_date",
        "file_name",
        "line_no",
    )


def replay_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay dead-lettered events with a corrected status and return those that were staged."""
    root = create_scratch_dir(spark, "replay")
    dead_letters = dead_letter_table(spark, f"{root}/dead_letters")
    dead_letters.append(
        judge_events(DataFolder(spark, data_dir).messages()).filter(~is_valid())
    )
    recovered = recovery.replay_rejected_events(
        dead_letters,
        staging_table(spark, f"{root}/staging"),
        Table(spark, f"{root}/journal"),
    )
    repair_columns = (
        "message_id",
        col("sent_status").alias("original_status"),
        "order_status",
    )
    return recovered.select(
        *repair_columns, "order_id", *_RECOVERED_COLUMNS, "updated_at", "order_date"
    )


def backfill_serving_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the serving table from previously staged events and return its rows."""
    serving = ServingTable(spark, create_scratch_dir(spark, "serving"))
    serving.backfill(DataFolder(spark, data_dir).staged(STREAMING))
    return serving.read()


def compact_upload_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and cluster the upload staging table and return its control totals."""
    staging = upload_staging_table(spark, create_scratch_dir(spark, "upload-staging"))
    upkeep.compact_partitions(
        staging.adopt(DataFolder(spark, data_dir).path("staged_uploads"))
    )
    return upkeep.partition_totals(staging.read())


def prune_superseded_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prune old, superseded rows and return retained and deleted counts by lane and load month."""
    staging = Staging.at(spark, create_scratch_dir(spark, "staging"))
    return upkeep.prune_superseded(DataFolder(spark, data_dir).seed(staging))


def erase_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply erasure requests and return each table's row count and amount before and after."""
    data = DataFolder(spark, data_dir)
    platform = Platform(spark, create_scratch_dir(spark, "platform"), with_serving=True)
    staging = data.seed(platform.staging)
    run_in_parallel(
        spark,
        lambda: platform.serving.backfill(staging.streaming.read()),
        lambda: refresh_warehouse(staging.read(), data.catalog(), platform.warehouse),
    )

    def snapshot_totals(suffix: str) -> DataFrame:
        tables = dict(zip(STAGED_TABLES.values(), staging.read().values(), strict=True))
        tables |= {"serving": platform.serving.read()} | platform.warehouse.latest()
        return checkpoint_to_storage(
            control_totals(tables).toDF(
                "table_name", f"rows_{suffix}", f"amount_{suffix}"
            )
        )

    totals_before = snapshot_totals("before")
    erasure.erase_customers(data.erasure_requests(), data.catalog(), platform)
    return totals_before.join(snapshot_totals("after"), "table_name").select(
        "table_name", "rows_before", "rows_after", "amount_before", "amount_after"
    )


def locate_erased_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw messages and files that still reference a customer who requested erasure."""
    data = DataFolder(spark, data_dir)
    mentions = find_mentions(
        data.raw_items(), erasure.get_customers_to_erase(data.erasure_requests())
    )
    return mentions.select(
        "store", "item", "customer_id", "mentions", "first_offset"
    ).distinct()


def _merge_increments(
    data: DataFolder, consumer: ChangeConsumer, ends: Sequence[datetime]
) -> None:
    """Split staged rows at the ``ends`` cutoffs, then commit and merge each increment in order."""
    root = create_scratch_dir(data.spark, "increments")
    staging = staging_table(data.spark, f"{root}/staging")
    orders = build_merged_orders_table(data.spark, f"{root}/orders")
    for increment in data.staged_between(ends):
        staging.append(increment)
        merge_increment([staging], orders, [consumer])
