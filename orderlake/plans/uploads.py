"""Ingestion of uploaded CSV files. Each file is loaded in full or rejected."""

import logging
import time
from collections.abc import Callable
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.rules import to_amount
from orderlake.functions.times import at_micros, to_epoch_micros
from orderlake.lanes.uploads import (
    aggregate_file_verdicts,
    is_accepted,
    validate_files,
    validate_records,
    stage_uploads_in_order,
    stage_uploads,
    with_record_offsets,
)
from orderlake.plans.upkeep import MAX_WRITES_PER_PARTITION, compact_partitions
from orderlake.schema import (
    AMOUNT,
    TIMESTAMP,
    LONG,
    STRING,
    UPLOAD_PREFIX,
    nullable_schema,
)
from orderlake.session import run_in_parallel, checkpoint_to_storage
from orderlake.sinks.quarantine import quarantine_files, get_rejected_files
from orderlake.sinks.tables import Step, Table
from orderlake.sources.bucket import Bucket, filter_by_write_time_range
from orderlake.streaming.batches import for_each_batch

FILE_VERDICT_SCHEMA = nullable_schema(
    object_id=LONG,
    object_name=STRING,
    finalized_at=TIMESTAMP,
    size_bytes=LONG,
    verdict=STRING,
    missing=STRING,
    record_no=LONG,
    records=LONG,
    rows_loaded=LONG,
    loaded_total=AMOUNT,
)

_IGNORED_SCHEMA = nullable_schema(object_id=LONG, object_name=STRING)

_JOB_NAME = "ingest_uploads"
_RETRY_SECONDS = (1, 10)
_LOG = logging.getLogger(__name__)


class UploadPipeline:
    """Loads uploads into ``staging`` and quarantines rejected files under ``rejected_root``.

    ``state_dir`` holds the lane's internal tables: the ``ledger`` of verdicts for processed files,
    and the parsed ``records`` of the latest load. Records are persisted first, so an interrupted
    load can resume from them even if senders have since overwritten their files.
    """

    def __init__(
        self, bucket: Bucket, staging: Table, state_dir: str, rejected_root: str
    ):
        self.bucket = bucket
        self.staging = staging
        self.rejected_root = rejected_root
        self.ledger = Table(staging.spark, f"{state_dir}/ledger", FILE_VERDICT_SCHEMA)
        self.records = Table(staging.spark, f"{state_dir}/records")
        self.ignored = Table(staging.spark, f"{state_dir}/ignored", _IGNORED_SCHEMA)
        self._checkpoint = f"{state_dir}/checkpoint"

    def ingest(self, ingested_at: Column | None = None) -> DataFrame:
        """List the bucket, load all new or overwritten files, and return their verdicts.

        ``ingested_at`` overrides the ingestion time and may reference ``finalized_at``. A failed
        write never rejects a file: it is retried, and if retries run out, the next call resumes it.
        """
        return self._load(None, ingested_at)

    def start(
        self, notifications: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that loads only the objects named in bucket notifications.

        The ledger tracks processed files, so duplicate notifications are harmless. The bucket is
        never listed; run :meth:`ingest` periodically to recover from lost notifications.
        """

        def process_batch(batch: DataFrame, step: Step) -> None:
            batch = checkpoint_to_storage(batch)
            outside_prefix = batch.filter(~col("object_name").startswith(UPLOAD_PREFIX))
            if not outside_prefix.isEmpty():
                self.ignored.append(outside_prefix, step)
            self._load(checkpoint_to_storage(self.bucket.notified(batch)), None)
            compact_partitions(self.staging, max_writes=MAX_WRITES_PER_PARTITION)

        return for_each_batch(notifications, process_batch, self._checkpoint, interval)

    def outcomes(self) -> DataFrame:
        """Return each object's outcome: ``inserted``, ``rejected`` or ``ignored`` (by prefix)."""
        outcome = when(is_accepted(), "inserted").when(~is_accepted(), "rejected")
        ignored = self.ignored.read().distinct()
        return (
            self.ledger.read()
            .unionByName(ignored, allowMissingColumns=True)
            .select(
                "object_id",
                "object_name",
                outcome.otherwise("ignored").alias("outcome"),
                "verdict",
                zeroifnull("rows_loaded").alias("rows_inserted"),
                to_amount(col("loaded_total")).alias("amount"),
            )
        )

    def _load(self, objects: DataFrame | None, ingested_at: Column | None) -> DataFrame:
        self.staging.ensure()
        last_step = self.records.last_step(_JOB_NAME)
        if last_step and not self.ledger.has(last_step):
            return self._finish(last_step, ingested_at).unionByName(
                self._load(objects, ingested_at)
            )

        objects = discover_uploads(self.bucket, self.ledger, objects)
        if objects is not None and objects.isEmpty():
            return self.ledger.read().limit(0)
        step = self.records.next_step(_JOB_NAME)
        files = self.bucket.uploads(self.staging.spark, objects)
        self.records.replace(validate_records(files).drop("sent"), step)
        return self._finish(step, ingested_at)

    def _finish(self, step: Step, ingested_at: Column | None) -> DataFrame:
        records = self.records.read()
        verdicts = checkpoint_to_storage(aggregate_file_verdicts(records))
        run_in_parallel(
            self.staging.spark,
            lambda: _with_retries(
                lambda: self._stage(records, verdicts, step, ingested_at)
            ),
            lambda: quarantine_files(
                verdicts, self.ledger.read(), self.bucket, self.rejected_root
            ),
        )
        self.ledger.append(verdicts, step)
        return verdicts

    def _stage(
        self,
        records: DataFrame,
        verdicts: DataFrame,
        step: Step,
        ingested_at: Column | None,
    ) -> None:
        """Append the records of accepted files to staging.

        Unless ``ingested_at`` is given, the step stores the last ingestion timestamp as a
        high-water mark, so timestamps keep increasing across loads.
        """
        if ingested_at is not None:
            return self.staging.append(
                stage_uploads(records, verdicts, ingested_at), step
            )
        last_step = self.staging.last_step(_JOB_NAME)
        start_micros = max(
            to_epoch_micros(datetime.now(UTC)), last_step and last_step.position or 0
        )
        file_offsets, (row_count,) = run_in_parallel(
            self.staging.spark,
            lambda: with_record_offsets(verdicts),
            verdicts.agg(zeroifnull(F.sum("rows_loaded"))).first,
        )
        orders = stage_uploads_in_order(records, file_offsets, at_micros(start_micros))
        self.staging.append(orders, step._replace(position=start_micros + row_count))


def discover_uploads(
    bucket: Bucket, ledger: Table, objects: DataFrame | None = None
) -> DataFrame | None:
    """Return the objects not yet in the ledger. As input or result, None means the whole bucket."""
    if not ledger.version():
        return objects
    objects = bucket.listing(ledger.spark) if objects is None else objects
    return checkpoint_to_storage(
        objects.join(
            filter_by_write_time_range(ledger.read(), objects), "object_id", "anti"
        )
    )


def quarantine_uploads(bucket: Bucket, ledger: Table, rejected_root: str) -> DataFrame:
    """Quarantine rejected files without loading accepted ones, and list all quarantined files.

    ``ledger`` must be dedicated to this job, not shared with a lane. It is written last, so a rerun
    after an interruption processes the remaining files.
    """
    verdicts = checkpoint_to_storage(
        validate_files(bucket.uploads(ledger.spark, discover_uploads(bucket, ledger)))
    )
    quarantine_files(verdicts, ledger.read(), bucket, rejected_root)
    ledger.append(verdicts)
    return get_rejected_files(ledger.read())


def _with_retries(write: Callable[[], None]) -> None:
    for delay in _RETRY_SECONDS:
        try:
            return write()
        except (OSError, Py4JJavaError, PySparkException):
            _LOG.warning(
                "writing uploads failed; trying again in %s s", delay, exc_info=True
            )
            time.sleep(delay)
    return write()
