"""Model queries. Predictive models train on data before a cutoff and are compared with actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.analytics.customers import rfm_measures
from orderlake.models import demand, outliers
from orderlake.models.cancellation import CancellationModel, build_labelled_orders
from orderlake.models.customer_value import forecast_customer_value
from orderlake.models.recommendations import recommend_products
from orderlake.models.segments import SegmentModel
from orderlake.queries.data_folder import DataFolder
from orderlake.session import checkpoint_to_storage, create_scratch_dir


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by their RFM measures."""
    data = DataFolder(spark, data_dir)
    customers = rfm_measures(data.orders())
    model = SegmentModel.fit(customers)
    model.save(spark, create_scratch_dir(spark, "segment-model"))
    return model.assign(customers)


def cancellation_risk(
    spark: SparkSession, data_dir: str, start: date = date(2025, 8, 1)
) -> DataFrame:
    """Score the cancellation risk of each order dated on or after ``start``."""
    data = DataFolder(spark, data_dir)
    orders = checkpoint_to_storage(build_labelled_orders(data.orders(), data.catalog()))
    model = CancellationModel(spark, create_scratch_dir(spark, "cancellation-model"))
    model.fit(orders.filter(col("order_date") < start))
    holdout = orders.filter((col("order_date") >= start) & col("order_id").isNotNull())
    scored = checkpoint_to_storage(model.score(holdout))
    model.report(scored)
    return scored


def customer_value_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 8, 1)
) -> DataFrame:
    """Forecast each customer's purchase propensity and spend for the 90 days from ``start``."""
    return forecast_customer_value(DataFolder(spark, data_dir).orders(), start)


def daily_sales_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2025, 9, 20)
) -> DataFrame:
    """Forecast daily order counts per region for the four weeks from ``start``."""
    return demand.forecast_daily_orders(DataFolder(spark, data_dir).orders(), start)


def product_recommendations(
    spark: SparkSession, data_dir: str, start: date = date(2025, 9, 1)
) -> DataFrame:
    """Recommend ten products per customer, training on sales before ``start``."""
    data = DataFolder(spark, data_dir)
    return recommend_products(data.orders(), data.catalog(), start)


def price_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of ordered quantity for each category."""
    data = DataFolder(spark, data_dir)
    return demand.estimate_price_elasticity(data.orders(), data.catalog())


def suspicious_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose price or quantity is an outlier for their product and customer."""
    data = DataFolder(spark, data_dir)
    return outliers.find_suspicious_orders(data.orders(), data.catalog())
