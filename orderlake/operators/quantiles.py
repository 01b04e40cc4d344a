"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from orderlake.operators.sequences import OrderedGroups


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return each group's ``size`` and one quantile column per entry in ``probabilities``.

    A quantile is the value at ascending rank ``ceil(probability * size)``. ``value_col`` must not
    contain nulls. Equal values are pre-aggregated, so ties add no ranking cost.
    """
    value_counts = df.groupBy(*keys, value_col).agg(count("*").alias("rows"))
    cumulative_counts = OrderedGroups.of(value_counts, keys, [value_col]).running(
        totals={"through": col("rows")}, overall={"size": col("rows")}
    )

    def quantile(probability: Fraction) -> Column:
        reaches_rank = (
            col("through") * probability.denominator
            >= col("size") * probability.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    quantile_cols = (
        quantile(probability).alias(name) for name, probability in probabilities.items()
    )
    return cumulative_counts.to_frame().groupBy(*keys, "size").agg(*quantile_cols)
