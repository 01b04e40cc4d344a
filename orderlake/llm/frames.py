"""What the operators share on the Spark side: row keys, stored steps and joins on hot keys."""

import math
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from orderlake.llm.arrays import BATCH_BYTES
from orderlake.operators.joins import lookup_join
from orderlake.session import (
    checkpoint_to_storage,
    scanned_bytes,
    create_scratch_dir,
    scratch_scope,
    get_shuffle_partitions,
    write_parquet,
)
from orderlake.storage import Location

_STEP_SETTINGS = {
    # Shuffle files go when their job ends, not at some later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # A batch is held outside the heap twice, by the JVM and by Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES),
    # Each thread of a vectored read keeps a buffer outside the heap as large as a column's chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}
_SMALL_INPUT_BYTES = range(2**20, 24 * 2**20)
_UNKNOWN_BYTES = 2**62
_HOT_KEYS = 10_000
_ROWS_PER_SHARE = 32
_BITMAP_WORDS = 2**20
_LABELS_PER_PARTITION = 32


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def spark_schema(schema: pa.Schema) -> StructType:
    return from_arrow_schema(schema)


def spread(rows: DataFrame) -> DataFrame:
    """Deal an input out to all cores if its files are too small for the scan to do so."""
    if scanned_bytes(rows) in _SMALL_INPUT_BYTES:
        return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
    return rows


def estimate_input_bytes(texts: DataFrame) -> int:
    """The size of the files behind ``texts``, or of the texts themselves if there are none."""
    if (size := scanned_bytes(texts)) < _UNKNOWN_BYTES:
        return size
    return texts.agg(F.sum(octet_length("text"))).first()[0] or 0


def task_count(spark: SparkSession, work: int, work_per_task: int) -> int:
    """Enough tasks to bound the work of each, and to use every core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(work / work_per_task))


def partition_labels(spark: SparkSession, count: int) -> Column:
    """An array of ``count`` numbers, one for each of as many hash partitions or buckets.

    Hashing the numbers from 0 on would leave a third of those empty, and give others several.
    """
    tried = count * _LABELS_PER_PARTITION
    by_partition = spark.range(tried, numPartitions=1).groupBy(
        pmod(F.hash("id"), lit(count))
    )
    least = dict(by_partition.min("id").collect())
    labels = ", ".join(f"{least.get(n, tried + n)}L" for n in range(count))
    return expr(f"array({labels})")


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of this package to executors that need not have the package."""

    class Shipped:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(Shipped())


@contextmanager
def _override_spark_conf(spark: SparkSession) -> Iterator[None]:
    before = {name: spark.conf.get(name, None) for name in _STEP_SETTINGS}
    try:
        for name, value in _STEP_SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored_step(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a function of a DataFrame at once, store its result and free its working space."""

    @wraps(compute)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = f"{create_scratch_dir(spark, compute.__name__.strip('_'))}/rows"
        with scratch_scope(spark), _override_spark_conf(spark):
            result = compute(rows, *args, **kwargs)
            write_parquet(result, path)
        return spark.read.schema(result.schema).parquet(path)

    return run


@stored_step
def stored(rows: DataFrame) -> DataFrame:
    return rows


@contextmanager
def saved_for_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Store bulky rows that only the steps in this block read."""
    spark = rows.sparkSession
    with Location(spark, create_scratch_dir(spark, "step")).working_folder(
        "rows"
    ) as folder:
        with _override_spark_conf(spark):
            write_parquet(rows, f"{folder}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def write_bucketed_table(
    spark: SparkSession, parts: Iterable[DataFrame], buckets: int, on: str
) -> DataFrame:
    """Store parts one by one as a bucketed table, which joins on ``on`` read without a shuffle."""
    name = f"orderlake_{uuid.uuid4().hex}"
    path = f"{create_scratch_dir(spark, 'buckets')}/rows"
    try:
        with _override_spark_conf(spark):
            for part in parts:
                part.write.bucketBy(buckets, on).saveAsTable(
                    name, "parquet", "append", path=path
                )
        return spark.table(name)
    finally:
        # Only the name goes: the table is external, and the result knows its files and buckets.
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def join_counted(rows: DataFrame, counted: DataFrame, on: str) -> DataFrame:
    """Inner join to narrow rows that are unique by ``on`` and whose ``count`` says how hot it is.

    The 10,000 hottest keys are broadcast, so no shuffled key has a ten-thousandth of the rows.
    Both inputs are read twice and should be stored.
    """
    hottest = broadcast(counted.orderBy(desc("count"), on).limit(_HOT_KEYS))
    return rows.join(hottest, on).unionByName(
        rows.join(hottest, on, "anti").join(counted, on)
    )


def join_few(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Inner join on ``key`` that shuffles only about those texts that the stored rows want."""
    return prefilter_by_keys(texts, wanted).join(wanted.hint("shuffle_hash"), "key")


def prefilter_by_keys(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """All texts whose ``key`` the stored rows want, and maybe others, without shuffling any.

    A bitmap of the wanted keys, of at most 2**20 words, screens the scan. The more keys there are,
    the more it lets through.
    """
    word = pmod(xxhash64(shiftright("key", 6)), lit(_BITMAP_WORDS)).alias("word")
    bit = expr("shiftleft(1L, int(key & 63))")
    bitmap = broadcast(wanted.groupBy(word).agg(bit_or(bit).alias("bits")))
    is_set = bit.bitwiseAND(col("bits")) != 0
    return (
        texts.select("*", word).join(bitmap, "word").where(is_set).drop("word", "bits")
    )


def join_shared(rows: DataFrame, wide: DataFrame, on: str) -> DataFrame:
    """Inner join of stored rows with a ``key`` to rows that are unique by ``on`` and may be large.

    The rows of the 10,000 hottest keys are salted, and their wide row is repeated for each salt.
    """
    most = lit(get_shuffle_partitions(rows.sparkSession))
    counts = rows.groupBy(on).count().where(col("count") > _ROWS_PER_SHARE)
    hottest = counts.orderBy(desc("count"), on).limit(_HOT_KEYS)
    shares = F.least(ceil(col("count") / _ROWS_PER_SHARE), most).alias("shares")
    hottest = broadcast(checkpoint_to_storage(hottest.select(on, shares)))
    rows, wide = (
        side.join(hottest, on, "left").fillna({"shares": 1}) for side in (rows, wide)
    )
    salted = rows.withColumn("salt", pmod(xxhash64("key"), "shares"))
    repeated = wide.withColumn("salt", explode(sequence(lit(0), col("shares") - 1)))
    return (
        salted.drop("shares").join(repeated.drop("shares"), [on, "salt"]).drop("salt")
    )


class KeyedRows:
    """Input rows, each with a unique whole-number key that is ordered like their ids.

    Unique ids are their own keys. If some are null or repeated, the rows are numbered and stored.
    """

    def __init__(
        self, rows: DataFrame, id_column: str = "doc_id", content: str = "text"
    ):
        self._id = col(id_column).cast("long")
        self._key = "_key"
        while self._key in map(str.lower, rows.columns):
            self._key += "_"
        uses = rows.groupBy(self._id.alias("id")).count()
        self._ids_are_keys = uses.where("id IS NULL OR count > 1").count() == 0
        if self._ids_are_keys:
            self._rows = rows.withColumn(self._key, self._id)
        else:
            ordered = rows.orderBy(self._id.asc_nulls_last(), xxhash64(content))
            self._rows = checkpoint_to_storage(
                ordered.withColumn(self._key, monotonically_increasing_id())
            )

    def select(self, *columns: Column | str) -> DataFrame:
        """``key`` and the given columns of the input."""
        return self._rows.select(col(self._key).alias("key"), *columns)

    def texts(self, *columns: Column | str) -> DataFrame:
        """``key``, a ``text`` that is never null, and the given columns."""
        return spread(self.select(text_or_empty(), *columns))

    def with_ids(self, results: DataFrame, column: str) -> DataFrame:
        """Turn a column of keys into the ids of those rows."""
        if self._ids_are_keys:
            return results
        ids = self.select(self._id.alias("_id")).withColumnRenamed("key", column)
        named = lookup_join(results, ids, [column], "left").withColumn(
            column, col("_id")
        )
        return named.select(results.columns)

    def attach(self, results: DataFrame) -> DataFrame:
        """The input rows with the columns of ``results``, which has at most one row per ``key``."""
        # Results grow with the input, so are never broadcast. Hashing spares sorting the texts.
        results = results.withColumnRenamed("key", self._key).hint("shuffle_hash")
        added = [name for name in results.columns if name != self._key]
        return self._rows.drop(*added).join(results, self._key, "left").drop(self._key)
