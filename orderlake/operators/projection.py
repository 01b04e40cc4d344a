"""Projection and repartitioning helpers for stages dominated by per-row parsing cost."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

from orderlake.session import scanned_bytes, get_shuffle_partitions

_TASK_BYTES = 32 * 2**20


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expression only once per row.

    Catalyst pushes a filter below a projection by copying the projected expressions into it, so a
    filter on a validation result would re-parse the payload for every field it references. Filters
    on generator output are not pushed down, so the columns are produced by a one-row ``inline``.
    """
    computed = struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = (name for name in rows.columns if name not in columns)
    return rows.select(*passthrough_cols, inline(array(computed)))


def repartition_by_columns(rows: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` into one partition per core, or more for large inputs.

    The count is explicit because AQE coalesces partitions by size and ignores their compute cost.
    """
    spark = rows.sparkSession
    partitions_by_size = min(
        scanned_bytes(rows) // _TASK_BYTES, get_shuffle_partitions(spark)
    )
    return rows.repartition(
        max(partitions_by_size, spark.sparkContext.defaultParallelism), *columns
    )


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan across all cores if it has at most one split per core.

    The rows of a small scan may be concentrated in a few splits. Larger scans are left unchanged.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan.repartition(num_cores)
        if scan.rdd.getNumPartitions() <= num_cores
        else scan
    )
