"""The object storage bucket that producers upload files to.

A *write* is one object version, ``(object_id, object_name, finalized_at)``. Every finalized write
has a unique id, so a re-upload under the same name is treated as a new file.
"""

import shutil
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderlake.functions.times import at_micros
from orderlake.lanes.uploads import filter_upload_files
from orderlake.operators.joins import lookup_join
from orderlake.operators.projection import repartition_by_columns
from orderlake.schema import (
    BUCKET_OBJECT_SCHEMA,
    BINARY,
    TIMESTAMP,
    LONG,
    NOTIFICATION_SCHEMA,
    STRING,
    UPLOAD_PREFIX,
    nullable_schema,
)
from orderlake.session import checkpoint_to_storage
from orderlake.sources.csv_parts import FileSplit, compute_splits
from orderlake.sources.listing import (
    DEFAULT_SPLIT_BYTES,
    repartition_by_size,
    list_files_recursive,
    stat_files,
    write_id,
)
from orderlake.sources.subscription import stream_parquet
from orderlake.storage import Location, resolve_task_file_system

_FILE_FIELDS = {
    "object_id": LONG,
    "object_name": STRING,
    "finalized_at": TIMESTAMP,
    "size_bytes": LONG,
}
_BYTE_RANGE_SCHEMA = nullable_schema(
    **_FILE_FIELDS, **dict.fromkeys(FileSplit._fields, LONG)
)
_FETCH_RESULT_SCHEMA = nullable_schema(
    **_FILE_FIELDS, records_before=LONG, content=BINARY
)
_COPY_RESULT_SCHEMA = nullable_schema(target=STRING)


class Bucket(Protocol):
    def listing(self, spark: SparkSession) -> DataFrame:
        """List the writes under the upload prefix."""

    def notified(self, notifications: DataFrame) -> DataFrame:
        """Resolve notifications to writes under the upload prefix, without listing the bucket."""

    def uploads(
        self, spark: SparkSession, writes: DataFrame | None = None
    ) -> DataFrame:
        """Read stored ``writes`` (default: all) with their ``content``. Files may be split."""

    def copy(self, writes: DataFrame, target_url: str) -> None:
        """Copy each stored write byte for byte to its ``target`` name under ``target_url``."""


@dataclass(frozen=True)
class ObjectLog:
    """A bucket backed by a Parquet log with one row per write, including its content."""

    path: str

    def listing(self, spark: SparkSession) -> DataFrame:
        return self.uploads(spark).drop("content")

    def notified(self, notifications: DataFrame) -> DataFrame:
        return filter_upload_files(notifications).distinct()

    def uploads(
        self, spark: SparkSession, writes: DataFrame | None = None
    ) -> DataFrame:
        files = filter_upload_files(
            spark.read.schema(BUCKET_OBJECT_SCHEMA).parquet(self.path)
        )
        if writes is None:
            return files
        ids = writes.select("object_id")
        return lookup_join(
            filter_by_write_time_range(files, writes), ids, ids.columns, "semi"
        )

    def copy(self, writes: DataFrame, target_url: str) -> None:
        def write_file(
            files: fs.FileSystem, base_path: str, row: dict
        ) -> Iterator[dict]:
            with files.open_output_stream(
                f"{base_path}/{row['target']}", compression=None
            ) as stream:
                stream.write(row["content"])
            yield row

        contents = filter_by_write_time_range(self.uploads(writes.sparkSession), writes)
        to_copy = lookup_join(
            contents, writes.select("object_id", "target"), ["object_id"]
        )
        _force_execution(
            _flat_map_files(to_copy, target_url, write_file, _COPY_RESULT_SCHEMA)
        )

    def notifications(self, spark: SparkSession) -> DataFrame:
        """Stream new writes from the log, without their content."""
        return stream_parquet(spark, self.path, NOTIFICATION_SCHEMA)


@dataclass(frozen=True)
class FolderBucket:
    """A bucket backed by the files under ``root``. Producers must publish files atomically.

    Files larger than ``part_bytes`` are read in record-aligned splits, each prefixed with the header.
    """

    root: str
    part_bytes: int = DEFAULT_SPLIT_BYTES

    def listing(self, spark: SparkSession) -> DataFrame:
        prefix_df = spark.range(1).select(
            lit(UPLOAD_PREFIX.rstrip("/")).alias("object_name")
        )
        return list_files_recursive(self._url(spark), prefix_df)

    def notified(self, notifications: DataFrame) -> DataFrame:
        return stat_files(
            self._url(notifications.sparkSession), filter_upload_files(notifications)
        )

    def uploads(
        self, spark: SparkSession, writes: DataFrame | None = None
    ) -> DataFrame:
        """Read file contents. Files modified since they were listed are deferred to the next load."""
        split_bytes = self.part_bytes

        def split_file(
            files: fs.FileSystem, base_path: str, row: dict
        ) -> Iterator[dict]:
            if row["size_bytes"] <= split_bytes:
                yield row | FileSplit(0, row["size_bytes"])._asdict()
            elif _is_current(files, base_path, row):
                with files.open_input_stream(
                    _path(base_path, row), compression=None
                ) as stream:
                    splits = compute_splits(stream, split_bytes)
                yield from (row | split._asdict() for split in splits)

        url = self._url(spark)
        writes = self.listing(spark) if writes is None else writes
        ranges = checkpoint_to_storage(
            _flat_map_files(
                repartition_by_columns(writes, "object_id"),
                url,
                split_file,
                _BYTE_RANGE_SCHEMA,
            )
        )
        return _flat_map_files(
            repartition_by_size(ranges), url, _fetch_byte_range, _FETCH_RESULT_SCHEMA
        )

    def copy(self, writes: DataFrame, target_url: str) -> None:
        def copy_file(
            files: fs.FileSystem, base_path: str, row: dict
        ) -> Iterator[dict]:
            if _is_current(files, base_path, row):
                target_fs, target_path = resolve_task_file_system(
                    f"{target_url}/{row['target']}"
                )
                with (
                    files.open_input_stream(
                        _path(base_path, row), compression=None
                    ) as source,
                    target_fs.open_output_stream(
                        target_path, compression=None
                    ) as target,
                ):
                    shutil.copyfileobj(source, target)
                yield row

        url = self._url(writes.sparkSession)
        _force_execution(
            _flat_map_files(
                repartition_by_columns(writes, "object_id"),
                url,
                copy_file,
                _COPY_RESULT_SCHEMA,
            )
        )

    def _url(self, spark: SparkSession) -> str:
        return Location(spark, self.root).url


def filter_by_write_time_range(df: DataFrame, writes: DataFrame) -> DataFrame:
    """Filter ``df`` to the ``finalized_at`` range of ``writes`` to enable data skipping."""
    finalized_micros = unix_micros("finalized_at")
    bounds = writes.agg(F.min(finalized_micros), F.max(finalized_micros)).first()
    return df.where(col("finalized_at").between(*map(at_micros, bounds)))


def _flat_map_files(
    df: DataFrame, url: str, func: Callable, schema: StructType
) -> DataFrame:
    """Flat-map ``func(file_system, base_path, row)`` over ``df``, resolving ``url`` in each task."""
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base_path = resolve_task_file_system(url)
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    list(func(files, base_path, row)), arrow_schema
                )

    return df.mapInArrow(map_partition, schema)


def _force_execution(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _path(base_path: str, row: dict) -> str:
    return f"{base_path}/{row['object_name']}"


def _is_current(files: fs.FileSystem, base_path: str, row: dict) -> bool:
    return (
        write_id(row["object_name"], files.get_file_info(_path(base_path, row)))
        == row["object_id"]
    )


def _fetch_byte_range(
    files: fs.FileSystem, base_path: str, row: dict
) -> Iterator[dict]:
    content = None
    if row["start"] is not None:
        with (
            suppress(FileNotFoundError),
            files.open_input_file(_path(base_path, row)) as file,
        ):
            header = file.read(row["header_bytes"]) + b"\r\n" if row["start"] else b""
            content = header + file.read_at(row["end"] - row["start"], row["start"])
    if _is_current(files, base_path, row):
        yield row | {"content": content}
    elif (row["start"], row["end"]) != (0, row["size_bytes"]):
        # Other tasks may have read the file's other splits, so fail to prevent a partial load.
        raise OSError(f"{row['object_name']} was written again while it was being read")
