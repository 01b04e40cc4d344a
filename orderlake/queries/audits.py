"""Data quality audits of the sources, staging tables and marts."""

from pyspark.sql import DataFrame, SparkSession

from orderlake.audits import events, lanes, marts, sampling, source, staging, uploads
from orderlake.lanes.uploads import validate_files
from orderlake.queries.data_folder import STAGED_TABLES, DataFolder
from orderlake.schema import BATCH, STREAMING, UPLOAD


def check_source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the database extract that violate each declared constraint."""
    return source.check_constraints(DataFolder(spark, data_dir).extract())


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts, updates and deletes the new snapshot would apply to batch staging."""
    data = DataFolder(spark, data_dir)
    return source.diff_snapshot(data.extract(), data.staged(BATCH))


def lane_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each lane's raw record count with its rejected, superseded and staged counts."""
    data = DataFolder(spark, data_dir)
    return lanes.reconcile_row_counts(data.extract(), data.messages(), data.objects())


def event_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and value types that producers send, and when each was first seen."""
    return events.detect_event_schema_drift(DataFolder(spark, data_dir).messages())


def upload_record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level validation errors in all uploads."""
    return uploads.find_record_errors(DataFolder(spark, data_dir).objects())


def upload_sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts, rejections and the most common error per sender and week."""
    return uploads.sender_scorecard(
        validate_files(DataFolder(spark, data_dir).objects())
    )


def refused_upload_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which rejected files were fixed and resubmitted, and which are still outstanding."""
    return uploads.track_resubmissions(
        validate_files(DataFolder(spark, data_dir).objects())
    )


def duplicate_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uploads that are byte-for-byte duplicates of an earlier file."""
    return uploads.find_duplicate_files(DataFolder(spark, data_dir).objects())


def repeated_staging_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows ingested each day from redeliveries and resent files."""
    return staging.count_duplicate_rows(
        DataFolder(spark, data_dir).lanes(STREAMING, UPLOAD)
    )


def ingest_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps longer than six hours in the streaming and upload lanes."""
    return staging.find_ingest_outages(
        DataFolder(spark, data_dir).lanes(STREAMING, UPLOAD)
    )


def approx_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from order change to staging, per lane and day."""
    return staging.ingest_lag(DataFolder(spark, data_dir).lanes())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among the order, customer and product keys in staging."""
    return staging.find_heavy_hitters(DataFolder(spark, data_dir).staged())


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, cardinality, skew and length of every staging column."""
    data = DataFolder(spark, data_dir)
    return staging.profile_columns(
        {name: data.staged(lane) for lane, name in STAGED_TABLES.items()}
    )


def lane_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each combination of lanes and report which lane the merge selects."""
    return lanes.lane_overlap(DataFolder(spark, data_dir).lanes())


def lane_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with conflicting values across lanes."""
    return lanes.find_lane_conflicts(DataFolder(spark, data_dir).lanes())


def stale_winner_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders for which the merge kept a stale status."""
    return lanes.find_stale_overwrites(DataFolder(spark, data_dir).lanes())


def serving_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the orders hidden by serving key collisions, per day."""
    return marts.find_serving_key_collisions(
        DataFolder(spark, data_dir).staged(STREAMING)
    )


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that break referential integrity between facts and dimensions."""
    data = DataFolder(spark, data_dir)
    return marts.check_referential_integrity(data.orders(), data.catalog())


def region_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each spelling variant of a region to its most frequent spelling."""
    return marts.find_region_variants(DataFolder(spark, data_dir).orders())


def audit_order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic stratified sample of 25 orders per source and month, with weights."""
    return sampling.draw_stratified_sample(DataFolder(spark, data_dir).orders())


def upload_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sender's missing and extra columns, and when the drift was first seen."""
    return uploads.detect_header_drift(DataFolder(spark, data_dir).objects())


def watermark_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the late streaming and upload rows that different watermark delays would drop."""
    return events.estimate_watermark_drops(
        DataFolder(spark, data_dir).lanes(STREAMING, UPLOAD)
    )


def lost_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing placement and shipment events that are implied by later events."""
    return events.find_missing_events(DataFolder(spark, data_dir).lanes())


def order_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue that later events moved out of its original month."""
    return marts.order_date_drift(DataFolder(spark, data_dir).staged())
