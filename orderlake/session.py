"""Spark session helpers and scratch storage that survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from orderlake.schema import TIMESTAMP
from orderlake.storage import Location

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has Parquet statistics, so time filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams use their own scheduler pool, so a long refresh does not block their micro-batches.
    "spark.scheduler.mode": "FAIR",
    # The running platform reuses more query plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SCRATCH_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the platform defaults, which do not affect query results."""
    builder = SparkSession.builder.appName("orderlake").config(
        map=_DEFAULT_SPARK_CONF | dict(settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on file sizes and ignoring filter selectivity."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def scanned_bytes(rows: DataFrame) -> int:
    """Return the total size in bytes of the input relations of ``rows``."""
    inputs = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(inputs.apply(i).stats().sizeInBytes()) for i in range(inputs.size()))


def _get_checkpoint_dir(spark: SparkSession) -> Location:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(-cluster)?(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderlake-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """A new folder under ``spark.checkpoint.dir``.

    It lasts until the enclosing :func:`scratch_scope` ends, or else the application.
    """
    if scope_dir := _SCRATCH_SCOPE.get():
        return f"{scope_dir}/{label}-{uuid.uuid4().hex}"
    return _get_checkpoint_dir(spark).new_temporary_folder(f"orderlake-{label}")


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete this block's scratch directories on exit so they do not accumulate in long runs."""
    with _get_checkpoint_dir(spark).working_folder("orderlake-scope") as scope_dir:
        token = _SCRATCH_SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCRATCH_SCOPE.reset(token)


def write_parquet(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write to a new path, without dictionary encoding for near-unique order IDs and timestamps."""
    high_cardinality_columns = [
        f.name for f in rows.schema if f.dataType == TIMESTAMP or f.name == "order_id"
    ]
    options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name in high_cardinality_columns
    }
    rows.write.options(**options).parquet(path, partitionBy=partition_by)


def checkpoint_to_storage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer
    accurate size statistics for downstream joins.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'step')}/rows"
    write_parquet(rows, path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
