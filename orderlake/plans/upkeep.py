"""Maintenance of the two append-only staging tables. Concurrent appends are preserved."""

from collections import Counter
from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, unix_micros

from orderlake.functions.times import at_micros, month_start, utc_date
from orderlake.operators.joins import lookup_join
from orderlake.schema import STREAMING, UPLOAD
from orderlake.session import run_in_parallel, checkpoint_to_storage
from orderlake.sinks.tables import Table
from orderlake.warehouse.layers import Staging
from orderlake.warehouse.merge import union_sources, with_lane

# Long-running jobs compact a date partition once it exceeds this number of writes.
MAX_WRITES_PER_PARTITION = 8


def compact_partitions(
    table: Table, dates: Collection[date] | None = None, max_writes: int = 1
) -> None:
    """Compact date partitions into a few clustered files, leaving other partitions untouched.

    By default, compact partitions with more than ``max_writes`` writes, along with any data that
    is not yet in the table's partition layout.
    """
    if dates is None:
        partition_prefix = f"/{table.partition_by}="
        write_counts = Counter(
            path.partition(partition_prefix)[2] for path in table.folders()
        )
        dates = [value for value, count in write_counts.items() if count > max_writes]
    table.rewrite(partitions=dates)


def partition_totals(staged: DataFrame) -> DataFrame:
    """Return control totals by date, region and status, which compaction must preserve."""
    return staged.groupBy("order_date", "region", "order_status").agg(
        F.count("*").alias("row_count"),
        F.sum("quantity").alias("units"),
        F.sum("order_total").alias("amount"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def prune_superseded(
    staging: Staging, retention: timedelta = timedelta(days=30)
) -> DataFrame:
    """Delete superseded streaming and upload rows and return kept and deleted counts by month.

    A row is deleted if it was ingested more than ``retention`` before the latest load overall and
    any lane has a strictly later row for the same order. This includes the current snapshot: if the
    database later archives such an order, no older row remains to fall back on. Only directories
    with rows to delete are rewritten, so a rerun writes nothing.
    """
    tables = {STREAMING: staging.streaming, UPLOAD: staging.uploads}
    versions = {lane: table.version() for lane, table in tables.items()}
    before = {lane: table.read(versions[lane]) for lane, table in tables.items()}
    latest_loads = checkpoint_to_storage(
        union_sources(staging.batch.read(), *before.values())
        .groupBy("order_id")
        .agg(F.max("ingested_at").alias("last_load"))
    )
    max_ingest_micros = (
        latest_loads.agg(unix_micros(F.max("last_load"))).first()[0] or 0
    )
    cutoff = at_micros(max_ingest_micros - retention // timedelta(microseconds=1))

    def flag_superseded(df: DataFrame) -> DataFrame:
        is_expired = col("ingested_at") < cutoff
        expired = lookup_join(
            df.filter(is_expired), latest_loads, ["order_id"], null_safe=True
        )
        flagged = expired.withColumn("doomed", col("ingested_at") < col("last_load"))
        recent = df.filter(~is_expired).withColumn("doomed", lit(False))
        return flagged.drop("last_load").unionByName(recent)

    deletions = (
        partial(tables[lane].delete, flag_superseded, versions[lane]) for lane in tables
    )
    run_in_parallel(latest_loads.sparkSession, *deletions)

    after = {lane: table.read() for lane, table in tables.items()}
    combined = union_sources(
        with_lane(before).withColumn("kept", lit(False)),
        with_lane(after).withColumn("kept", lit(True)),
    ).filter(unix_micros("ingested_at") <= max_ingest_micros)
    after_count = count_if("kept")
    before_count = count_if(~col("kept"))
    return combined.groupBy(
        "lane", month_start(utc_date("ingested_at")).alias("ingest_month")
    ).agg(
        after_count.alias("kept_rows"),
        (before_count - after_count).alias("deleted_rows"),
    )
