"""Many-to-one joins that handle skewed join keys."""

import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from orderlake.session import estimate_size_bytes, scanned_bytes, get_shuffle_partitions

BROADCAST_BYTES = 8 * 2**20

_MAX_HOT_KEYS = 2000
_SALTS_PER_PARTITION = 4
_SAMPLED_BYTES = 16 * 2**20
_MIN_SAMPLE_FRACTION = 1e-5

# Maximum number of keys collected to the driver and pushed down as a scan filter.
_MAX_PUSHED_KEYS = 5000


def isin_bulk(column: str, values: Iterable[int | date | str]) -> Column:
    """Build an ``isin`` predicate with a single JVM call instead of one per value."""
    literals = ", ".join(map(_to_sql_literal, values))
    return expr(f"`{column}` IN ({literals})") if literals else lit(False)


def _to_sql_literal(value: int | date | str) -> str:
    if isinstance(value, str):
        return f"string(X'{value.encode().hex()}')"
    return f"DATE '{value}'" if isinstance(value, date) else f"{value:d}L"


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. Supports inner, left, semi and anti joins."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` appears in ``keys_df``, including null keys.

    Up to ``_MAX_PUSHED_KEYS`` keys are pushed down as an IN list, and larger sets as a range. If
    the files are sorted by the key, Parquet statistics skip all other row groups and pages.
    """
    distinct_keys = keys_df.select(key).distinct()
    key_col = col(key)
    values = [value for (value,) in distinct_keys.take(_MAX_PUSHED_KEYS + 1)]
    if len(values) <= _MAX_PUSHED_KEYS:
        in_list = isin_bulk(key, (value for value in values if value is not None))
        return df.filter(in_list | key_col.isNull() if None in values else in_list)
    in_range = (
        key_col.between(*keys_df.agg(F.min(key), F.max(key)).first()) | key_col.isNull()
    )
    return null_safe_join(df.filter(in_range), distinct_keys, [key], "semi")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` that has few rows per key. Join key types must match.

    The lookup is broadcast only if its files are known to be small. Otherwise ``df`` is sampled to
    find hot keys that would fill more than one shuffle partition. Their rows are salted, and their
    lookup rows replicated, in proportion to the skew. The salt comes from the input partition id,
    which also spreads identical rows and is stable across task retries. Sampling affects only the
    partition balance, never the result.
    """
    join = null_safe_join if null_safe else DataFrame.join
    if estimate_size_bytes(lookup) <= BROADCAST_BYTES:
        return join(df, broadcast(lookup), list(keys), how)

    df, lookup = (side.withColumn("_key", xxhash64(*keys)) for side in (df, lookup))
    num_salts = _salt_count_per_key(df)
    salted = df.withColumn("_salt", spark_partition_id() % num_salts)
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return join(
        salted.drop("_key"), replicated.drop("_key"), [*keys, "_salt"], how
    ).drop("_salt")


def _salt_count_per_key(df: DataFrame) -> Column:
    """Return the number of salts per ``_key``: a few per partition a hot key would fill, else 1."""
    num_partitions = max(2, min(get_shuffle_partitions(df.sparkSession), _MAX_HOT_KEYS))
    fraction = min(
        max(_SAMPLED_BYTES / max(scanned_bytes(df), 1), _MIN_SAMPLE_FRACTION), 1.0
    )
    counts_df = df.select("_key").sample(fraction, seed=0).rollup("_key").count()
    key_counts = dict(counts_df.orderBy(desc("count"), "_key").take(num_partitions + 1))
    total = key_counts.pop(None, 0)
    keys_by_salt_count = defaultdict(list)
    for key, count in key_counts.items():
        if (partitions_filled := count * num_partitions / total) > 1:
            keys_by_salt_count[
                _SALTS_PER_PARTITION * 2 ** math.ceil(math.log2(partitions_filled))
            ].append(key)
    hot_key_cases = (
        when(isin_bulk("_key", keys), num_salts)
        for num_salts, keys in keys_by_salt_count.items()
    )
    return coalesce(*hot_key_cases, lit(1))
