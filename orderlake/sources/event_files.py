"""Read JSON Lines files as ``(file_name, line_no, line)`` rows.

Lines end at LF, CRLF or CR and are numbered from 1 per file, including blank lines.
"""

import io
import os
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    posexplode,
    replace,
    sequence,
    when,
)

from orderlake.operators.joins import lookup_join
from orderlake.operators.projection import repartition_by_columns
from orderlake.session import checkpoint_to_storage
from orderlake.sources.listing import (
    DEFAULT_SPLIT_BYTES,
    repartition_by_size,
    list_files_recursive,
)
from orderlake.storage import Location, resolve_task_file_system

_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|lz4|zst)\z"
_LINES_PER_BATCH = 10_000


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``(file_name, content)`` into lines, repartitioned to avoid skew from large files."""
    # Literal replacements and a single-character split are several times faster than one regex.
    lf, cr, crlf = map(lit, ("\n", "\r", "\r\n"))
    lines = F.split(replace(replace("content", crlf, lf), cr, lf), "\n")
    exploded = files.select("file_name", posexplode(lines).alias("place", "line"))
    numbered = exploded.selectExpr("file_name", "place + 1L AS line_no", "line")
    return repartition_by_columns(numbered, "file_name", "line_no")


def read_lines(
    spark: SparkSession, path: str, split_bytes: int = DEFAULT_SPLIT_BYTES
) -> DataFrame:
    """Recursively read the lines of all files at a path or glob, including hidden files.

    ``file_name`` holds the file's URL. Large uncompressed files are read in parallel splits. Lines
    are numbered within each split, then offset by the line counts of the preceding splits.
    """
    if not (urls := Location(spark, path).matches()):
        raise FileNotFoundError(f"there is nothing at {path}")
    root = os.path.commonprefix(urls).rpartition("/")[0]
    names_df = spark.createDataFrame(
        [(url[len(root) + 1 :],) for url in urls], "object_name string"
    )

    is_compressed = col("object_name").rlike(_COMPRESSED_FILE_PATTERN)
    size = col("size_bytes")
    split_size = when(is_compressed, size).otherwise(split_bytes)
    splits = (
        list_files_recursive(root, names_df)
        .filter(size > 0)
        .withColumn("start", explode(sequence(lit(0), size - 1, split_size)))
        .withColumns(
            {"end": least(col("start") + split_size, size), "compressed": is_compressed}
        )
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_task_file_system(root)
        for split in (row for batch in batches for row in batch.to_pylist()):
            lines = enumerate(
                _read_split_lines(
                    file_system, f"{base_path}/{split['object_name']}", split
                ),
                1,
            )
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                split_key = [f"{root}/{split['object_name']}"], [split["start"]]
                columns = [
                    *(value * len(chunk) for value in split_key),
                    *map(list, zip(*chunk)),
                ]
                yield pa.record_batch(columns, ["file_name", "split", "place", "line"])

    schema = "file_name string, split long, place long, line binary"
    lines = checkpoint_to_storage(
        repartition_by_size(splits).mapInArrow(read_partition, schema)
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    counts = lines.groupBy("file_name", "split").count()
    offsets = checkpoint_to_storage(
        counts.withColumn("before", cumulative_count - col("count"))
    )
    return lookup_join(lines, offsets, ["file_name", "split"]).selectExpr(
        "file_name", "before + place AS line_no", "string(line) AS line"
    )


def _read_split_lines(
    file_system: fs.FileSystem, path: str, split: dict
) -> Iterator[bytes]:
    """Yield lines that start within a split. Latin-1 keeps character and byte offsets equal."""
    position = max(split["start"] - 1, 0)
    stream = (
        file_system.open_input_stream(path)
        if split["compressed"]
        else file_system.open_input_file(path)
    )
    if position:
        stream.seek(position)
    with io.TextIOWrapper(stream, "latin-1", newline="") as reader:
        for line in reader:
            if position >= split["end"] and not split["compressed"]:
                return
            if position >= split["start"]:
                yield line.rstrip("\r\n").encode("latin-1")
            position += len(line)
