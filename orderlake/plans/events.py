"""Streaming ingestion of order events and publishing of event files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, when, xxhash64
from pyspark.sql.streaming import StreamingQuery

from orderlake.lanes.events import (
    is_valid,
    judge_events,
    validate_event_lines,
    stage_events,
)
from orderlake.operators.projection import repartition_small_scan
from orderlake.schema import (
    BINARY,
    TIMESTAMP,
    LONG,
    MESSAGE_SCHEMA,
    STRING,
    nullable_schema,
)
from orderlake.session import cached, run_in_parallel, checkpoint_to_storage
from orderlake.sinks.serving import ServingTable
from orderlake.sinks.tables import Step, Table
from orderlake.streaming.batches import for_each_batch

DEAD_LETTER_SCHEMA = nullable_schema(
    message_id=LONG,
    publish_time=TIMESTAMP,
    payload=BINARY,
    verdict=STRING,
    missing=STRING,
)


class InvalidEventError(ValueError):
    """Raised when a message fails validation and ``fail_on_invalid`` is set."""


def dead_letter_table(spark: SparkSession, path: str) -> Table:
    """Return the table that keeps invalid messages for repair, with raw payload and ``verdict``."""
    return Table(spark, path, DEAD_LETTER_SCHEMA)


@dataclass(frozen=True)
class EventPipeline:
    """Validates events and routes them to the staging, dead-letter and serving sinks.

    ``clock`` overrides the ingestion timestamp and may reference message columns. With
    ``fail_on_invalid``, an invalid message fails the job before any of its batch is written.
    """

    staging: Table
    dead_letters: Table
    serving: ServingTable | None = None
    fail_on_invalid: bool = False
    clock: Column | None = None

    def fan_out(self, messages: DataFrame, step: Step) -> None:
        """Parse a batch once and write it to every sink that has not yet committed ``step``."""
        with cached(
            _clear_valid_payloads(judge_events(repartition_small_scan(messages)))
        ) as validated_df:
            valid_df = validated_df.filter(is_valid())
            invalid_df = validated_df.filter(~is_valid())
            if self.fail_on_invalid and (
                invalid_row := invalid_df.select("message_id", "verdict").first()
            ):
                raise InvalidEventError(
                    f"message {invalid_row.message_id} is invalid: {invalid_row.verdict}"
                )
            self.staging.append(stage_events(valid_df, self.clock), step)
            writes = [lambda: self.dead_letters.append(invalid_df, step)]
            if self.serving:
                writes.append(lambda: self.serving.upsert(valid_df, step))
            run_in_parallel(messages.sparkSession, *writes)


def ingest_events(
    messages: DataFrame,
    pipeline: EventPipeline,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start ingesting a stream of raw messages, resuming from ``checkpoint`` after a restart."""
    pipeline.staging.ensure()
    return for_each_batch(messages, pipeline.fan_out, checkpoint, trigger_interval)


def validate_events(messages: DataFrame, dead_letters: Table) -> DataFrame:
    """Validate stored messages without ingesting them. Invalid ones overwrite ``dead_letters``."""
    validated_df = _clear_valid_payloads(judge_events(messages))
    results_df = checkpoint_to_storage(validated_df.select(*DEAD_LETTER_SCHEMA.names))
    dead_letters.replace(results_df.filter(~is_valid()))
    return results_df.select("message_id", "verdict", "missing")


@dataclass(frozen=True)
class EventFileValidation:
    """Per-line validation results for event files: ``(file_name, line_no, verdict, order_id)``."""

    verdicts: DataFrame

    def skipped(self) -> DataFrame:
        return self.verdicts.filter(~is_valid()).drop("order_id")

    def published_count(self) -> int:
        return self.verdicts.filter(is_valid()).count()


def publish_event_files(
    lines: DataFrame, subscription_path: str
) -> EventFileValidation:
    """Append valid lines as messages to the Parquet folder that the event pipeline reads.

    Message ids are hashed from the file name, line number and payload, so republishing a file
    looks like a redelivery.
    """
    validated_df = checkpoint_to_storage(
        validate_event_lines(lines).select(
            "file_name",
            "line_no",
            "verdict",
            *(
                when(is_valid(), col(name)).alias(name)
                for name in ("order_id", "payload")
            ),
        )
    )
    messages = validated_df.filter(is_valid()).select(
        xxhash64("file_name", "line_no", "payload"), current_timestamp(), "payload"
    )
    messages.toDF(*MESSAGE_SCHEMA.names).write.mode("append").parquet(subscription_path)
    return EventFileValidation(validated_df.drop("payload"))


def _clear_valid_payloads(validated_df: DataFrame) -> DataFrame:
    return validated_df.withColumn("payload", when(~is_valid(), col("payload"))).drop(
        "sent_status"
    )
