"""Demand forecasting and price elasticity estimation."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    log,
    pmod,
    regr_intercept,
    regr_r2,
    regr_slope,
    sequence,
    try_divide,
    when,
    zeroifnull,
)

from orderlake.session import checkpoint_to_storage
from orderlake.warehouse.sales import exclude_cancelled, aggregate_sales
from orderlake.warehouse.star import with_product_attributes


def forecast_daily_orders(
    orders: DataFrame,
    start: date,
    horizon_days: int = 28,
    min_history_days: int = 28,
    half_life_days: int = 56,
) -> DataFrame:
    """Return forecast and actual daily order counts per region for ``horizon_days`` from ``start``.

    The forecast is the region's exponentially weighted level times a weekday factor shared by all
    regions. ``baseline_orders`` is the simple mean over the preceding ``horizon_days``.
    Neither uses data dated ``start`` or later.
    """
    day = col("day")
    order_count = col("order_count")
    daily_sales = checkpoint_to_storage(
        aggregate_sales(
            orders, "region", datediff("order_date", lit(start)).alias("day")
        )
        .dropna(subset=["region", "day"])
        .select("region", "day", "order_count")
    )
    factors = lit(_weekday_factors(daily_sales.filter(day < 0)))

    def decay_weight(offset: Column) -> Column:
        return F.pow(2.0, offset / half_life_days)

    def seasonal_factor(offset: Column) -> Column:
        return factors[pmod(offset, lit(7))]

    past_days = sequence(F.min(day), lit(-1))
    exposure = aggregate(
        past_days, lit(0.0), lambda acc, d: acc + decay_weight(d) * seasonal_factor(d)
    )
    region_stats = (
        daily_sales.filter(day < 0)
        .groupBy("region")
        .agg(
            count("*").alias("history_days"),
            zeroifnull(
                try_divide(F.sum(decay_weight(day) * order_count), exposure)
            ).alias("level"),
            (
                F.sum(when(day >= -horizon_days, order_count).otherwise(0))
                / horizon_days
            ).alias("baseline_orders"),
        )
        .filter(col("history_days") >= min_history_days)
    )
    return (
        region_stats.withColumn("day", explode(sequence(lit(0), lit(horizon_days - 1))))
        .join(
            daily_sales.filter(day.between(0, horizon_days - 1)),
            ["region", "day"],
            "left",
        )
        .select(
            "region",
            date_add(lit(start), day).alias("order_date"),
            zeroifnull(order_count).alias("actual_orders"),
            "baseline_orders",
            (col("level") * seasonal_factor(day)).alias("forecast_orders"),
        )
    )


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return each weekday's mean sales relative to the average, indexed by day offset modulo 7."""
    weekday_sales = history.groupBy(pmod("day", lit(7))).agg(
        F.sum("order_count"), F.min("day")
    )
    totals = weekday_sales.collect()
    first_day = min((min_day for _, _, min_day in totals), default=0)
    means = [0.0] * 7
    for weekday, sales, _ in totals:
        means[weekday] = sales / len(range(weekday - 7, first_day - 1, -7))
    return [7 * mean / (sum(means) or 1) for mean in means]


def estimate_price_elasticity(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Regress log(quantity) on log(unit price / list price) per category, by least squares."""
    # Scale prices to exact whole numbers so that equal ratios cannot differ by a rounding error.
    unit_price, list_price = (
        (col(name) * 10**6).cast("double") for name in ("unit_price", "list_price")
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in "xy")
    return (
        with_product_attributes(
            exclude_cancelled(orders), catalog, "category", "list_price"
        )
        .filter("quantity > 0 AND unit_price > 0 AND list_price > 0")
        .withColumns({"x": log(unit_price / list_price), "y": log("quantity")})
        .groupBy("category")
        .agg(
            count("*").alias("order_count"),
            when(x_varies, regr_slope("y", "x")).alias("elasticity"),
            when(x_varies, regr_intercept("y", "x")).alias("intercept"),
            when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
        )
    )
