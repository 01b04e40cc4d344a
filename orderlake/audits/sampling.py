"""Deterministic samples that an auditor can reproduce from the source systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, sha2

from orderlake.functions.rules import is_non_empty
from orderlake.functions.times import order_month
from orderlake.operators.joins import null_safe_join
from orderlake.operators.ranking import top_n_per_key

_STRATUM_COLUMNS = ("source", "order_month")


def draw_stratified_sample(orders: DataFrame, per_stratum: int = 25) -> DataFrame:
    """Sample the orders whose ids have the lowest SHA-256 digests, per source and month.

    ``weight`` is the number of orders that each sampled order represents.
    """
    population = orders.filter(is_non_empty("order_id")).select(
        "order_id", "source", order_month(), "order_status", "order_total"
    )
    sample = top_n_per_key(
        population, _STRATUM_COLUMNS, [sha2("order_id", 256)], per_stratum
    )
    stratum_sizes = population.groupBy(*_STRATUM_COLUMNS).agg(
        count("*").alias("stratum_size")
    )
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    return null_safe_join(
        sample.drop("position"), stratum_sizes, _STRATUM_COLUMNS
    ).withColumn("weight", weight)
