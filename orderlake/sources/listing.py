"""List files under a root directory as ``(object_id, object_name, finalized_at, size_bytes)``.

Spark's file sources ignore names that start with ``_`` or ``.``, skip empty files and do not detect
overwrites. This module runs its own breadth-first listing on the executors instead.
"""

import hashlib
import math
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import BooleanType

from orderlake.operators.projection import repartition_by_columns
from orderlake.schema import TIMESTAMP, LONG, STRING, nullable_schema
from orderlake.session import checkpoint_to_storage
from orderlake.storage import resolve_task_file_system

DEFAULT_SPLIT_BYTES = 32 * 2**20

_ENTRY_SCHEMA = nullable_schema(
    object_id=LONG,
    object_name=STRING,
    finalized_at=TIMESTAMP,
    size_bytes=LONG,
    is_folder=BooleanType(),
)


def stat_files(root: str, names_df: DataFrame) -> DataFrame:
    """Return metadata for each ``object_name`` that is an existing file, without a listing."""
    return (
        _list_entries(root, names_df, children=False)
        .filter("NOT is_folder")
        .drop("is_folder")
    )


def list_files_recursive(root: str, names_df: DataFrame) -> DataFrame:
    """Recursively list the files at or under each ``object_name``."""
    entries = level_entries = _list_entries(root, names_df, children=True)
    while not (directories := level_entries.filter("is_folder")).isEmpty():
        level_entries = _list_entries(root, directories, children=True)
        entries = entries.unionByName(level_entries)
    return entries.filter("NOT is_folder").drop("is_folder")


def repartition_by_size(splits: DataFrame) -> DataFrame:
    """Repartition materialized ``(start, end)`` splits, scaling partition count with total bytes."""
    total_bytes = splits.agg(F.sum(col("end") - col("start"))).first()[0] or 0
    num_partitions = max(
        math.ceil(total_bytes / DEFAULT_SPLIT_BYTES),
        splits.sparkSession.sparkContext.defaultParallelism,
    )
    return splits.repartition(num_partitions, "object_id", "start")


def write_id(name: str, info: fs.FileInfo) -> int:
    """Hash a file's name, modification time and size into an id that changes on overwrite."""
    digest = hashlib.blake2b(
        f"{name}\0{info.mtime_ns}\0{info.size}".encode(), digest_size=8
    )
    return int.from_bytes(digest.digest(), signed=True)


def _list_entries(root: str, names_df: DataFrame, children: bool) -> DataFrame:
    def list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_task_file_system(root)
        for batch in batches:
            names = batch["object_name"].to_pylist()
            for name, info in zip(
                names, file_system.get_file_info([f"{base_path}/{n}" for n in names])
            ):
                if children and info.type == fs.FileType.Directory:
                    child_infos = file_system.get_file_info(
                        fs.FileSelector(info.path, allow_not_found=True)
                    )
                    yield _build_entry_batch(
                        [f"{name}/{child.base_name}" for child in child_infos],
                        child_infos,
                    )
                elif info.type != fs.FileType.NotFound:
                    yield _build_entry_batch([name], [info])

    distinct_names = repartition_by_columns(
        names_df.select("object_name"), "object_name"
    ).distinct()
    return checkpoint_to_storage(
        distinct_names.mapInArrow(list_partition, _ENTRY_SCHEMA)
    )


def _build_entry_batch(names: list[str], infos: list[fs.FileInfo]) -> pa.RecordBatch:
    columns = [
        pa.array(map(write_id, names, infos), pa.int64()),
        pa.array(names, pa.string()),
        pa.array(
            [(info.mtime_ns or 0) // 1000 for info in infos], pa.timestamp("us", "UTC")
        ),
        pa.array([info.size for info in infos], pa.int64()),
        pa.array([info.type == fs.FileType.Directory for info in infos], pa.bool_()),
    ]
    return pa.record_batch(columns, _ENTRY_SCHEMA.names)
