"""Queries that run the three ingestion lanes on unprocessed raw inputs."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from orderlake.lanes import uploads as upload_rules
from orderlake.plans import events, snapshot, uploads
from orderlake.plans.platform import IngestClock, Schedule, Platform, Sources
from orderlake.plans.refresh import control_totals
from orderlake.queries.data_folder import DataFolder
from orderlake.session import create_scratch_dir
from orderlake.sinks.serving import ServingTable
from orderlake.sinks.tables import Table
from orderlake.warehouse.layers import staging_table, upload_staging_table

SNAPSHOT_TAKEN_AT = datetime(2025, 12, 28, 2, tzinfo=UTC)


def ingest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the nightly order database snapshot and return the batch staging table."""
    staging = staging_table(spark, create_scratch_dir(spark, "batch-staging"))
    return snapshot.ingest_snapshot(DataFolder(spark, data_dir).database(), staging)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all messages, dead-letter the invalid ones, and return each message's verdict."""
    dead_letters = events.dead_letter_table(
        spark, create_scratch_dir(spark, "dead-letters")
    )
    return events.validate_events(DataFolder(spark, data_dir).messages(), dead_letters)


def ingest_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages and return the streaming staging table."""
    return _build_event_staging(spark, data_dir, serving=None).read()


def ingest_events_with_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages into the staging and serving tables and return the serving table."""
    serving = ServingTable(spark, create_scratch_dir(spark, "serving"))
    _build_event_staging(spark, data_dir, serving)
    return serving.read()


def screen_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate event file lines, publish valid ones as messages, and return each line's verdict."""
    lines = DataFolder(spark, data_dir).event_lines()
    return events.publish_event_files(
        lines, create_scratch_dir(spark, "subscription")
    ).verdicts


def read_csv_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the records of all uploads, mapping fields by each file's own header."""
    return upload_rules.read_csv_by_header(DataFolder(spark, data_dir).objects())


def gate_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each upload and report either its acceptance or its first error."""
    verdicts = upload_rules.validate_files(DataFolder(spark, data_dir).objects())
    return verdicts.drop("finalized_at", "size_bytes", "records", "loaded_total")


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all uploaded files and return the upload staging table."""
    root = create_scratch_dir(spark, "uploads")
    staging = upload_staging_table(spark, f"{root}/staging")
    uploads.UploadPipeline(
        DataFolder(spark, data_dir).bucket(), staging, root, root
    ).ingest()
    return staging.read()


def load_notified_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploads as bucket notifications arrive and return each object's outcome."""
    root = create_scratch_dir(spark, "uploads")
    bucket = DataFolder(spark, data_dir).bucket()
    pipeline = uploads.UploadPipeline(
        bucket, upload_staging_table(spark, f"{root}/staging"), root, root
    )
    pipeline.start(bucket.notifications(spark)).awaitTermination()
    return pipeline.outcomes()


def quarantine_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine all rejected files and list the contents of the quarantine directory."""
    root = create_scratch_dir(spark, "quarantine")
    ledger = Table(spark, f"{root}/ledger", uploads.FILE_VERDICT_SCHEMA)
    return uploads.quarantine_uploads(
        DataFolder(spark, data_dir).bucket(), ledger, root
    )


def load_all_lanes_to_sales(
    spark: SparkSession, data_dir: str, snapshot_taken_at: datetime = SNAPSHOT_TAKEN_AT
) -> DataFrame:
    """Ingest all lanes on top of the existing staging data and return daily sales by region."""
    data = DataFolder(spark, data_dir)
    platform = Platform(spark, create_scratch_dir(spark, "platform"))
    data.seed(platform.staging)
    return platform.load_to_sales(
        _build_sources(data), IngestClock.on_arrival(snapshot_taken_at)
    )


def run_platform_continuously(
    spark: SparkSession, data_dir: str, refreshes: int = 2
) -> DataFrame:
    """Run until all input is ingested and return the last warehouse release's control totals."""
    data = DataFolder(spark, data_dir)
    platform = Platform(spark, create_scratch_dir(spark, "platform"))
    schedule = Schedule(
        "500 milliseconds", refresh_every=timedelta(seconds=1), refreshes=refreshes
    )
    *_, last_release = platform.run(_build_sources(data), data.catalog, schedule)
    return control_totals(platform.warehouse.read(last_release))


def _build_event_staging(
    spark: SparkSession, data_dir: str, serving: ServingTable | None
) -> Table:
    root = create_scratch_dir(spark, "events")
    staging = staging_table(spark, f"{root}/staging")
    dead_letters = events.dead_letter_table(spark, f"{root}/dead_letters")
    pipeline = events.EventPipeline(staging, dead_letters, serving)
    messages = DataFolder(spark, data_dir).message_stream()
    events.ingest_events(messages, pipeline, f"{root}/checkpoint").awaitTermination()
    return staging


def _build_sources(data: DataFolder) -> Sources:
    return Sources(data.database(), data.message_stream(), data.bucket())
