"""Additive aggregates that support adding and retracting rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def net_totals(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` by all other columns, dropping groups whose measures all net to zero."""
    keys = [name for name in df.columns if name not in measures]
    totals = df.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in measures))
    return totals.filter(" OR ".join(f"{name} != 0" for name in measures))


def negate_measures(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Negate ``measures`` to produce rows that retract ``df`` in :func:`net_totals`."""
    return df.withColumns({name: -col(name) for name in measures})
