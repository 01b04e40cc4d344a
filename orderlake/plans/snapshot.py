"""Nightly snapshot ingestion from the order database."""

from pyspark.sql import Column, DataFrame

from orderlake.lanes.snapshot import stage_snapshot
from orderlake.sinks.tables import Table, materialize
from orderlake.sources.database import OrderDatabase


def ingest_snapshot(
    database: OrderDatabase, staging: Table, ingested_at: Column | None = None
) -> DataFrame:
    """Overwrite batch staging with each order's latest valid version and return the stored rows."""
    return materialize(
        stage_snapshot(database.read(staging.spark), ingested_at), staging
    )
