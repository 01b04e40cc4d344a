"""Detect orders that pass validation but look like data entry errors or abuse."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
    var_pop,
    when,
    zeroifnull,
)

from orderlake.functions.rules import all_matching_rules, is_non_empty
from orderlake.functions.times import MINUTE, period_index
from orderlake.operators.joins import lookup_join
from orderlake.session import run_in_parallel, checkpoint_to_storage

_OUTPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "order_total",
)

# Products with fewer orders fall back to their list price, then to global price statistics.
_MIN_ORDERS = 5
# Minimum log-scale standard deviations, so an ordinary discount or second unit is not flagged.
_MIN_PRICE_SPREAD = 0.2
_MIN_QUANTITY_SPREAD = 0.4
_MIN_SPREAD_ACROSS_PRODUCTS = 1.0
_RATE_SPREAD = 0.6
# Each order covers one product, so a typical checkout creates several in the same minute.
_TYPICAL_CHECKOUT_SIZE = 3
# Standard deviations between the 10th and the 90th percentile of a normal distribution.
_DECILE_RANGE = 2.563


def find_suspicious_orders(
    orders: DataFrame, catalog: DataFrame, threshold: float = 4.0
) -> DataFrame:
    """Return orders with a price, quantity or order rate z-score over ``threshold``, with reasons.

    Price is compared with the product's median, or the global median for unknown products. Quantity
    is compared with the customer's other orders, and orders per minute with the customer's other
    active minutes, so bulk buyers and shared accounts get a higher baseline than households.
    ``score`` is the largest z-score. Non-positive prices are always flagged.
    """
    derived_columns = {
        "size": log(greatest("quantity", lit(1))),
        "minute": period_index("created_at", MINUTE),
    }
    orders = checkpoint_to_storage(
        orders.withColumns(derived_columns).select(*_OUTPUT_COLUMNS, *derived_columns)
    )
    product_stats, customer_stats, bursts, global_stats = run_in_parallel(
        orders.sparkSession,
        lambda: checkpoint_to_storage(_product_price_stats(orders, catalog)),
        lambda: checkpoint_to_storage(_customer_size_stats(orders)),
        lambda: checkpoint_to_storage(
            _score_order_rates(orders).filter(col("rate_distance") > threshold)
        ),
        lambda: _global_price_stats(orders),
    )
    mean_size, size_variance = customer_stats.selectExpr(
        "try_divide(sum(summed_size), sum(orders))",
        "try_divide(sum(scatter), sum(orders - 1))",
    ).first()
    size_stddev = max((size_variance or 0) ** 0.5, _MIN_QUANTITY_SPREAD)

    # Replace the order's own size with the global mean so an outlier cannot inflate its baseline.
    size = col("size")
    order_count = coalesce("orders", lit(1))
    expected_size = (
        zeroifnull(col("summed_size") - size) + (mean_size or 0)
    ) / order_count
    quantity_z_score = (size - expected_size) / (
        size_stddev * sqrt(1 + 1 / order_count)
    )
    price_z_score = (log("unit_price") - log("usual_price")) / col("price_spread")
    rules = {
        "nonpositive_price": col("unit_price") <= 0,
        "price_too_low": price_z_score < -threshold,
        "price_too_high": price_z_score > threshold,
        "quantity_too_high": quantity_z_score > threshold,
        "too_many_orders": col("rate_distance") > threshold,
    }
    min_score = when(rules["nonpositive_price"], threshold)
    with_customer = lookup_join(orders, customer_stats, ["customer_id"], "left")
    with_rate = lookup_join(with_customer, bursts, ["customer_id", "minute"], "left")
    scores = F.abs(price_z_score), quantity_z_score, "rate_distance", min_score
    return (
        lookup_join(with_rate, product_stats, ["product_id"], "left")
        .fillna(global_stats)
        .select(
            *_OUTPUT_COLUMNS,
            exp(expected_size).alias("usual_quantity"),
            "usual_price",
            greatest(*scores).alias("score"),
            all_matching_rules(rules).alias("reasons"),
        )
        .filter(col("reasons") != "")
    )


def _product_price_stats(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    deciles = percentile_approx(col("unit_price").cast("double"), [0.1, 0.5, 0.9], 1000)
    p10, median, p90 = (col("deciles")[i] for i in range(3))
    is_rare = col("orders") < _MIN_ORDERS
    list_price = when(
        is_rare & (col("list_price") > 0), col("list_price").cast("double")
    )
    spread = when(~is_rare, log(p90 / p10) / _DECILE_RANGE)
    return (
        orders.filter(col("unit_price") > 0)
        .filter(is_non_empty("product_id"))
        .groupBy("product_id")
        .agg(count("*").alias("orders"), deciles.alias("deciles"))
        .join(catalog, "product_id", "left")
        .filter(~is_rare | list_price.isNotNull())
        .select(
            "product_id",
            coalesce(list_price, median).alias("usual_price"),
            greatest(spread, lit(_MIN_PRICE_SPREAD)).alias("price_spread"),
        )
    )


def _global_price_stats(orders: DataFrame) -> dict[str, float]:
    prices = orders.filter(col("unit_price") > 0).select(
        col("unit_price").cast("double")
    )
    (deciles,) = prices.agg(
        percentile_approx("unit_price", [0.1, 0.5, 0.9], 1000)
    ).first()
    p10, median, p90 = deciles or (1.0, 1.0, 1.0)
    spread = max(math.log(p90 / p10) / _DECILE_RANGE, _MIN_SPREAD_ACROSS_PRODUCTS)
    return {"usual_price": median, "price_spread": spread}


def _score_order_rates(orders: DataFrame) -> DataFrame:
    """Score each multi-order minute against the customer's mean orders per active minute.

    The minute being scored counts as a single order in that mean.
    """
    valid_orders = orders.filter(
        is_non_empty("customer_id") & col("minute").isNotNull()
    )
    minute_counts = checkpoint_to_storage(
        valid_orders.groupBy("customer_id", "minute").count()
    )
    customer_totals = minute_counts.groupBy("customer_id").agg(
        F.sum("count").alias("all_orders"), count("*").alias("minutes")
    )
    mean_rate = (col("all_orders") - col("count") + 1) / col("minutes")
    baseline_rate = greatest(mean_rate, lit(_TYPICAL_CHECKOUT_SIZE))
    z_score = (log(col("count") / baseline_rate) / _RATE_SPREAD).alias("rate_distance")
    multi_order_minutes = lookup_join(
        minute_counts.filter("count > 1"),
        checkpoint_to_storage(customer_totals),
        ["customer_id"],
    )
    return multi_order_minutes.select("customer_id", "minute", z_score)


def _customer_size_stats(orders: DataFrame) -> DataFrame:
    return (
        orders.filter(is_non_empty("customer_id"))
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            F.sum("size").alias("summed_size"),
            (var_pop("size") * count("*")).alias("scatter"),
        )
    )
