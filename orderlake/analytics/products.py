"""Product revenue and pricing analytics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    lag,
    lit,
    try_divide,
    when,
)

from orderlake.functions.rules import to_amount
from orderlake.functions.times import order_month
from orderlake.operators.sequences import OrderedGroups
from orderlake.warehouse.sales import (
    exclude_cancelled,
    product_revenue,
    aggregate_sales,
)
from orderlake.warehouse.star import with_product_attributes

_REVENUE_SORT_KEYS = ("negated_revenue", "product_id")


def top_products_per_region_month(
    orders: DataFrame, catalog: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top products by revenue per region and month, with their previous month's rank."""
    sales = aggregate_sales(orders, "region", order_month(), "product_id")
    monthly_revenue = sales.dropna(subset=["order_month", "product_id"]).drop(
        "order_count"
    )
    ranked = (
        OrderedGroups.of(
            _with_sort_key(monthly_revenue),
            ["region", "order_month"],
            _REVENUE_SORT_KEYS,
        )
        .running(totals={"position": lit(1)})
        .to_frame()
        .withColumn("position", col("position").cast("int"))
    )
    month_window = Window.partitionBy("product_id", "region").orderBy("order_month")
    sold_previous_month = add_months(lag("order_month").over(month_window), 1) == col(
        "order_month"
    )
    previous_position = when(sold_previous_month, lag("position").over(month_window))
    top_products = ranked.withColumn("previous_position", previous_position).filter(
        f"position <= {top_n}"
    )
    return with_product_attributes(top_products, catalog, "product_name").select(
        "region",
        "order_month",
        "position",
        "product_id",
        "product_name",
        "units",
        "revenue",
        "previous_position",
    )


def classify_products_abc(
    orders: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of those ranked above it.

    Products with zero or negative revenue are class C and have a null ``cumulative_share``.
    """
    products = _with_sort_key(product_revenue(orders)).withColumn(
        "earns", col("revenue") > 0
    )
    ranked = OrderedGroups.of(products, ["earns"], _REVENUE_SORT_KEYS).running(
        totals={"through": col("revenue")}, overall={"total": col("revenue")}
    )
    has_revenue = col("earns")
    cumulative_revenue = to_amount(col("through"))
    total_revenue = to_amount(col("total"))
    scaled_preceding_revenue = (cumulative_revenue - col("revenue")) * 100
    abc_class = (
        when(has_revenue & (scaled_preceding_revenue < total_revenue * a_percent), "A")
        .when(has_revenue & (scaled_preceding_revenue < total_revenue * b_percent), "B")
        .otherwise("C")
    )
    share = when(
        has_revenue, cumulative_revenue.cast("double") / total_revenue.cast("double")
    )
    abc_cols = (share.alias("cumulative_share"), abc_class.alias("abc_class"))
    return ranked.to_frame().select("product_id", "units", "revenue", *abc_cols)


def compare_to_list_price(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare actual revenue with revenue at list price, by category and month."""
    unit_price = col("unit_price")
    list_price = col("list_price")
    list_value = col("list_value")
    discount = (list_value.cast("decimal(37,2)") - col("revenue")).cast("double")
    return (
        with_product_attributes(
            exclude_cancelled(orders), catalog, "category", "list_price"
        )
        .filter(list_price.isNotNull())
        .groupBy("category", order_month())
        .agg(
            count("*").alias("order_count"),
            count_if(unit_price < list_price).alias("below_list"),
            count_if(unit_price > list_price).alias("above_list"),
            F.sum("order_total").alias("revenue"),
            F.sum(col("quantity") * list_price).alias("list_value"),
        )
        .withColumn("discount_rate", try_divide(discount, list_value.cast("double")))
    )


def _with_sort_key(df: DataFrame) -> DataFrame:
    return df.withColumn("negated_revenue", -col("revenue"))
