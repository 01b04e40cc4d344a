"""Predict cancellation risk from features available when an order is placed."""

from dataclasses import asdict
from functools import partial

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    log1p,
    when,
    zeroifnull,
)

from orderlake.models.linear import LinearModel, fit_logistic_regression
from orderlake.operators.joins import lookup_join
from orderlake.schema import CANCELLED, DELIVERED
from orderlake.session import run_in_parallel
from orderlake.sinks.tables import Table
from orderlake.sinks.versions import VersionLog
from orderlake.warehouse.star import with_product_attributes

# Columns target-encoded by historical cancellation rate, each with its smoothing weight in orders.
# Smoothing makes rare or unseen values fall back to the overall rate.
_PRIOR_ORDERS = {"customer_id": 10, "category": 50, "region": 50}
_SIZE_COLUMNS = ("quantity", "order_total")
_FEATURES = [
    *(f"{name}_rate" for name in _PRIOR_ORDERS),
    *(f"log_{name}" for name in _SIZE_COLUMNS),
]


def build_labelled_orders(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each order's model inputs and ``cancelled`` label, which is null for open orders."""
    status = col("order_status")
    label = when(status.isin(CANCELLED, DELIVERED), status == CANCELLED).alias(
        "cancelled"
    )
    enriched_orders = with_product_attributes(orders, catalog, "category")
    return enriched_orders.select(
        "order_id", "order_date", *_PRIOR_ORDERS, *_SIZE_COLUMNS, label
    )


class CancellationModel:
    """Logistic regression on past cancellation rates and order size, persisted under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._counts = {
            name: Table(spark, f"{path}/counts_by_{name}") for name in _PRIOR_ORDERS
        }
        self._fits = VersionLog(spark, f"{path}/fits")
        self.reports = VersionLog(spark, f"{path}/reports")

    def fit(self, orders: DataFrame) -> None:
        """Train on the closed orders from :func:`build_labelled_orders` and save the model."""
        closed_orders = orders.filter(col("cancelled").isNotNull())
        count_exprs = (
            count("*").alias("orders"),
            count_if("cancelled").alias("cancellations"),
        )
        write_tasks = (
            partial(table.replace, closed_orders.groupBy(name).agg(*count_exprs))
            for name, table in self._counts.items()
        )
        totals, *_ = run_in_parallel(
            orders.sparkSession, closed_orders.agg(*count_exprs).first, *write_tasks
        )
        rates = {
            "overall": (totals.cancellations + 1) / (totals.orders + 2),
            "versions": {name: table.version() for name, table in self._counts.items()},
        }
        # Use leave-one-out rates so that an order's label does not leak into its own features.
        training_df = self._with_features(
            closed_orders, **rates, leave_out=col("cancelled").cast("int")
        )
        model = fit_logistic_regression(training_df, _FEATURES, col("cancelled"))
        self._fits.publish(lambda _: {"rates": rates, "model": asdict(model)})

    def score(self, orders: DataFrame) -> DataFrame:
        """Score rows from :func:`build_labelled_orders` with the saved model.

        Returns ``(order_id, cancelled, risk)``.
        """
        saved_fit = self._fits.read()
        risk = LinearModel(**saved_fit["model"]).probability().alias("risk")
        return self._with_features(orders, **saved_fit["rates"]).select(
            "order_id", "cancelled", risk
        )

    def report(self, predictions: DataFrame) -> dict[str, float | None]:
        """Compute, save and return evaluation metrics for the scored orders that have closed."""
        closed_orders = predictions.dropna(subset="cancelled").selectExpr(
            "risk", "double(cancelled) AS label"
        )
        metrics = closed_orders.selectExpr(
            "count(*) AS closed_orders",
            "avg(label) AS cancelled_share",
            "avg(risk) AS mean_risk",
            "avg(pow(risk - label, 2)) AS brier_score",
        ).first()
        has_both_classes = metrics.cancelled_share not in (None, 0, 1)
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
        auc = evaluator.evaluate(closed_orders) if has_both_classes else None
        report = metrics.asDict() | {"area_under_roc": auc}
        self.reports.publish(lambda _: report)
        return report

    def _with_features(
        self,
        orders: DataFrame,
        overall: float,
        versions: dict[str, int],
        leave_out: Column | None = None,
    ) -> DataFrame:
        order_count = zeroifnull("orders")
        cancelled_count = zeroifnull("cancellations")
        if leave_out is not None:
            order_count = order_count - 1
            cancelled_count = cancelled_count - leave_out
        for name, prior in _PRIOR_ORDERS.items():
            counts = self._counts[name].read(versions[name])
            log_rate = log(
                (cancelled_count + prior * overall) / (order_count + prior)
            ).alias(f"{name}_rate")
            joined = lookup_join(orders, counts, [name], "left", null_safe=True)
            orders = joined.select(*orders.columns, log_rate)
        size_features = {
            f"log_{name}": log1p(greatest(name, lit(0))) for name in _SIZE_COLUMNS
        }
        return orders.withColumns(size_features)
