"""Active customer estimates from daily HyperLogLog sketches, mergeable over any date range."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
)

from orderlake.warehouse.sales import filter_customer_sales

# 2**14 registers: at most 16 KB per sketch, with a standard error below 1%.
_HLL_PRECISION = 14


def build_daily_sketches(orders: DataFrame) -> DataFrame:
    """Return the sales count and an HLL sketch of customer ids for each region and day with sales."""
    return (
        filter_customer_sales(orders)
        .groupBy("region", "order_date")
        .agg(
            count("*").alias("order_count"),
            hll_sketch_agg("customer_id", _HLL_PRECISION).alias("buyers"),
        )
    )


def count_trailing_active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers per region over trailing windows ending on each sketch's date."""
    date_window = Window.partitionBy("region").orderBy(unix_date("order_date"))
    estimates = {
        f"customers_{days}d": hll_sketch_estimate(
            hll_union_agg("buyers").over(
                date_window.rangeBetween(1 - days, Window.currentRow)
            )
        )
        for days in window_days
    }
    return sketches.withColumns(estimates).drop("buyers")


def count_active_customers_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct customers per region from ``start_date`` to ``end_date``, inclusive."""
    return (
        sketches.filter(col("order_date").between(start_date, end_date))
        .groupBy("region")
        .agg(hll_sketch_estimate(hll_union_agg("buyers")).alias("customers"))
    )
