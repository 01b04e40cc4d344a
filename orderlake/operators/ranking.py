"""Top-N selection and deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``position``.

    Spark plans this as a window group limit on both sides of the shuffle, so each task shuffles at
    most ``n`` rows per key, regardless of how many it reads.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], ranking_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``ranking_cols`` for each key. Nulls rank lowest."""
    order_by = [desc_nulls_last(name) for name in ranking_cols]
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def with_tiebreakers(
    ranking_cols: Sequence[str], columns: Sequence[str]
) -> tuple[str, ...]:
    """Append the remaining ``columns`` to ``ranking_cols`` so that distinct rows never tie."""
    return (*ranking_cols, *(name for name in columns if name not in ranking_cols))
