"""Orchestration of the three ingestion pipelines and the downstream warehouse."""

import itertools
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.streaming import StreamingQuery

from orderlake.plans.events import EventPipeline, dead_letter_table, ingest_events
from orderlake.plans.refresh import refresh_daily_sales, refresh_warehouse
from orderlake.plans.snapshot import ingest_snapshot
from orderlake.plans.upkeep import MAX_WRITES_PER_PARTITION, compact_partitions
from orderlake.plans.uploads import UploadPipeline
from orderlake.session import run_in_parallel, scratch_scope
from orderlake.sinks.quarantine import get_files_pending_removal
from orderlake.sinks.serving import ServingTable
from orderlake.sinks.tables import Table
from orderlake.sources.bucket import Bucket, FolderBucket
from orderlake.sources.database import OrderDatabase
from orderlake.storage import Location
from orderlake.warehouse.layers import Staging, Warehouse

# Glob patterns for the non-warehouse tables, relative to the platform root.
_TABLE_FOLDERS = (
    "{staging,events,uploads,incremental,erasure}/*",
    "serving",
    "live/*/*",
)


@dataclass(frozen=True)
class Sources:
    """The order data sources. ``messages`` is a streaming DataFrame."""

    database: OrderDatabase
    messages: DataFrame
    bucket: Bucket


@dataclass(frozen=True)
class IngestClock:
    """The ingestion timestamp each pipeline sets on its rows. Defaults to the current time."""

    snapshot: Column | None = None
    events: Column | None = None
    uploads: Column | None = None

    @classmethod
    def on_arrival(cls, snapshot_taken_at: datetime) -> Self:
        """Use arrival times as ingestion timestamps, regardless of when the job runs."""
        return cls(lit(snapshot_taken_at), col("publish_time"), col("finalized_at"))


@dataclass(frozen=True)
class Schedule:
    """Job intervals for a running platform.

    If ``refreshes`` is set, the platform shuts down after that many refreshes, and the last one
    waits for all pending events. A date partition of upload staging is compacted once more than
    ``writes_per_date`` loads have appended to it.
    """

    events_every: str = "10 seconds"
    refresh_every: timedelta = timedelta(minutes=15)
    snapshot_every: timedelta = timedelta(days=1)
    refreshes: int | None = None
    writes_per_date: int = MAX_WRITES_PER_PARTITION


class Platform:
    """All tables of one deployment, stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, with_serving: bool = False):
        self.spark = spark
        self.root = root
        self.staging = Staging.at(spark, f"{root}/staging")
        self.warehouse = Warehouse.at(spark, root)
        self.dead_letters = dead_letter_table(spark, f"{root}/events/dead_letters")
        self.replayed_events = Table(spark, f"{root}/events/replayed")
        self.serving = ServingTable(spark, f"{root}/serving") if with_serving else None

    def start_events(
        self,
        messages: DataFrame,
        trigger_interval: str | None = None,
        fail_on_invalid: bool = False,
        clock: Column | None = None,
    ) -> StreamingQuery:
        sinks = (self.staging.streaming, self.dead_letters, self.serving)
        pipeline = EventPipeline(*sinks, fail_on_invalid, clock)
        return ingest_events(
            messages, pipeline, f"{self.root}/events/checkpoint", trigger_interval
        )

    def upload_lane(self, bucket: Bucket) -> UploadPipeline:
        """Build the upload pipeline for ``bucket``.

        Rejected files are quarantined under the bucket root for a ``FolderBucket``, and under the
        platform root otherwise.
        """
        rejected_root = bucket.root if isinstance(bucket, FolderBucket) else self.root
        return UploadPipeline(
            bucket, self.staging.uploads, f"{self.root}/uploads", rejected_root
        )

    def load_all_lanes(self, sources: Sources, clock: IngestClock) -> None:
        """Ingest the available data from all sources in parallel. Reruns are idempotent."""
        run_in_parallel(
            self.spark,
            lambda: self.start_events(
                sources.messages, clock=clock.events
            ).awaitTermination(),
            lambda: self.upload_lane(sources.bucket).ingest(clock.uploads),
            lambda: ingest_snapshot(
                sources.database, self.staging.batch, clock.snapshot
            ),
        )

    def load_to_sales(self, sources: Sources, clock: IngestClock) -> DataFrame:
        """Ingest and merge all sources, and return the published daily sales by region."""
        self.load_all_lanes(sources, clock)
        release = refresh_daily_sales(self.staging.read(), self.warehouse)
        return self.warehouse.read(release)["daily_sales_by_region"]

    def run(
        self,
        sources: Sources,
        read_catalog: Callable[[], DataFrame],
        schedule: Schedule,
    ) -> Iterator[int]:
        """Run on a wall-clock schedule, yielding each warehouse release number.

        Events are ingested continuously, even during a refresh. Each refresh first loads new
        uploads and, if due, a database snapshot. Closing the iterator stops the stream.
        """
        event_query = self.start_events(sources.messages, schedule.events_every)
        next_snapshot_at = time.monotonic()
        try:
            for refresh_no in itertools.count(1):
                started_at = time.monotonic()
                loads = [self.upload_lane(sources.bucket).ingest]
                if started_at >= next_snapshot_at:
                    loads.append(
                        lambda: ingest_snapshot(sources.database, self.staging.batch)
                    )
                    next_snapshot_at = (
                        started_at + schedule.snapshot_every.total_seconds()
                    )
                if refresh_no == schedule.refreshes:
                    loads.append(event_query.processAllAvailable)
                with scratch_scope(self.spark):
                    run_in_parallel(self.spark, *loads)
                    compact_partitions(
                        self.staging.uploads, max_writes=schedule.writes_per_date
                    )
                yield refresh_warehouse(
                    self.staging.read(), read_catalog(), self.warehouse
                )

                # Wait on the query instead of sleeping, so a stream failure raises immediately.
                wait_seconds = (
                    started_at
                    + schedule.refresh_every.total_seconds()
                    - time.monotonic()
                )
                if refresh_no == schedule.refreshes or event_query.awaitTermination(
                    max(wait_seconds, 0.01)
                ):
                    return
        finally:
            event_query.stop()

    def leftovers(
        self, grace_period: timedelta, bucket: FolderBucket | None = None
    ) -> DataFrame:
        """List each ``path`` that a retention job may delete, without deleting anything."""
        table_paths = Location(
            self.spark, f"{self.root}/{{{','.join(_TABLE_FOLDERS)}}}"
        ).matches()
        tables = (Table(self.spark, path) for path in table_paths)
        folders = [
            folder for table in tables for folder in table.unused_folders(grace_period)
        ]
        folders += self.warehouse.unused_folders(grace_period)
        paths = self.spark.createDataFrame(
            [(folder,) for folder in folders], "path string"
        )
        if bucket is None:
            return paths
        ledger_df = self.upload_lane(bucket).ledger.read()
        rejected_files = get_files_pending_removal(
            bucket.listing(self.spark), ledger_df
        )
        bucket_url = Location(self.spark, bucket.root).url
        return paths.union(
            rejected_files.select(concat(lit(f"{bucket_url}/"), "object_name"))
        )
