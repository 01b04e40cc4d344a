"""Forecast each customer's purchase probability and expected spend."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    when,
)

from orderlake.functions.rules import sum_amount
from orderlake.models.linear import fit_log_normal_regression, fit_logistic_regression
from orderlake.session import run_in_parallel, checkpoint_to_storage
from orderlake.warehouse.sales import filter_customer_sales

# A purchase day's weight decays to 1/e after this many days.
_DECAY_DAYS = 90
# Added to a customer's observation period, so that one recent purchase does not imply a high rate.
_PRIOR_DAYS = 60


def forecast_customer_value(
    orders: DataFrame, start: date, horizon_days: int = 90
) -> DataFrame:
    """Return forecasts and actuals over ``horizon_days`` for customers with sales before ``start``.

    The models are trained at a cutoff ``horizon_days`` earlier, so all labels are known by
    ``start``. Data dated ``start`` or later never affects a prediction.
    """
    training_cutoff = start - timedelta(days=horizon_days)
    histories = checkpoint_to_storage(
        _build_customer_histories(orders, [training_cutoff, start], horizon_days)
    )
    activity = _activity_features()
    spending = _spending_features()
    features_df = histories.withColumns(activity | spending)
    training_df = features_df.filter(col("start") == training_cutoff)
    purchase_model, spend_model = run_in_parallel(
        orders.sparkSession,
        lambda: fit_logistic_regression(
            training_df, [*activity], col("actual_orders") > 0
        ),
        lambda: fit_log_normal_regression(
            training_df, [*activity, *spending], col("actual_value")
        ),
    )
    return features_df.filter(col("start") == start).select(
        "customer_id",
        "past_orders",
        "past_value",
        "actual_orders",
        "actual_value",
        purchase_model.probability().alias("buy_probability"),
        (purchase_model.probability() * spend_model.exponential()).alias(
            "predicted_value"
        ),
    )


def _build_customer_histories(
    orders: DataFrame, cutoffs: list[date], horizon_days: int
) -> DataFrame:
    """Aggregate each customer's sales before each cutoff and over the horizon that starts at it."""
    purchase_days = (
        filter_customer_sales(orders)
        .groupBy("customer_id", "order_date")
        .agg(
            count("*").alias("orders"),
            F.sum("order_total").alias("value"),
            F.sum(log1p(greatest("order_total", lit(0)))).alias("log_value"),
            F.sum(log1p(greatest("quantity", lit(0)))).alias("log_units"),
        )
        .withColumn("start", explode(lit(cutoffs)))
        .withColumn("age", datediff("start", "order_date"))
    )
    age = col("age")

    def before_cutoff(value: Column) -> Column:
        return when(age > 0, value)

    def within_horizon(value: Column) -> Column:
        return when(age.between(1 - horizon_days, 0), value).otherwise(0)

    return (
        purchase_days.groupBy("customer_id", "start")
        .agg(
            F.sum(before_cutoff(col("orders"))).alias("past_orders"),
            sum_amount(before_cutoff(col("value"))).alias("past_value"),
            F.sum(within_horizon(col("orders"))).alias("actual_orders"),
            sum_amount(within_horizon(col("value"))).alias("actual_value"),
            count(before_cutoff(age)).alias("purchase_days"),
            F.sum(before_cutoff(exp(-age / _DECAY_DAYS))).alias("faded_days"),
            F.min(before_cutoff(age)).alias("silence"),
            F.max(age).alias("tenure"),
            *(
                F.sum(before_cutoff(col(name))).alias(name)
                for name in ("log_value", "log_units")
            ),
        )
        .filter(col("tenure") > 0)
    )


def _activity_features() -> dict[str, Column]:
    purchase_days = col("purchase_days")
    recency = col("silence")
    tenure = col("tenure")
    rate_while_active = purchase_days / (tenure - recency + _PRIOR_DAYS)
    return {
        "any_activity": log(col("faded_days") + 0.05),
        "much_activity": log1p("faded_days"),
        "rate": log(purchase_days / (tenure + _PRIOR_DAYS)),
        "purchases_missed": log1p(recency * rate_while_active),
    }


def _spending_features() -> dict[str, Column]:
    order_count = col("past_orders")
    return {
        "usual_value": col("log_value") / order_count,
        "usual_units": col("log_units") / order_count,
        "basket_size": log(order_count / col("purchase_days")),
    }
