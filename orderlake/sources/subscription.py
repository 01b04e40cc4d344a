"""Streams of raw order messages as ``(message_id, publish_time, payload)``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, shiftleft, xxhash64
from pyspark.sql.types import StructType

from orderlake.schema import MESSAGE_SCHEMA

_BATCH_BYTES_PER_CORE = 256 * 2**20
_OFFSET_BITS = 48


def read_event_stream(
    spark: SparkSession, source: str, options: Mapping[str, str]
) -> DataFrame:
    """Stream from a ``kafka`` topic, or from a directory of ``parquet`` messages or ``text`` lines.

    ``options`` are passed to the corresponding Spark source; file sources require ``path``.
    """
    if source == "parquet":
        return stream_parquet(spark, schema=MESSAGE_SCHEMA, **options)
    if source == "text":
        return from_text(
            spark.readStream.load(
                format=source, **_build_file_source_options(spark, options)
            )
        )
    if source == "kafka":
        return from_kafka(spark.readStream.load(format=source, **options))
    raise ValueError(f"unknown event source {source!r}; use kafka, parquet or text")


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Partition and offset form an id unique within one topic."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    payload = coalesce("value", lit(b""))
    return records.select(message_id, "timestamp", payload).toDF(*MESSAGE_SCHEMA.names)


def from_text(lines: DataFrame) -> DataFrame:
    """Convert text lines to messages, using the file modification time as the publish time.

    Identical lines within a file share a message id and count as redeliveries.
    """
    return lines.select(
        xxhash64("_metadata.file_path", "value"),
        "_metadata.file_modification_time",
        col("value").cast("binary"),
    ).toDF(*MESSAGE_SCHEMA.names)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet file, or a directory of incoming Parquet files, as a stream."""
    reader = spark.readStream.schema(schema).options(
        **_build_file_source_options(spark, options)
    )
    # The file source treats a plain path as a directory, whereas a glob can also match a file.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def _build_file_source_options(
    spark: SparkSession, overrides: Mapping[str, str]
) -> dict[str, str]:
    """Apply ``overrides`` to defaults that include old files and size batches to the cluster."""
    defaults = {"maxFileAge": "36500d"}
    if "maxFilesPerTrigger" not in overrides:
        max_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        defaults["maxBytesPerTrigger"] = str(max_bytes)
    return defaults | dict(overrides)
