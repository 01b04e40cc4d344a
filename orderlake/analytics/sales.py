"""Sales over time, by region and by category.

Window functions run over daily or monthly aggregates, so partition size is bounded by the date range.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    explode,
    get,
    grouping,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lead,
    lit,
    sort_array,
    transform,
    when,
)

from orderlake.functions.rules import to_amount, is_non_empty, is_sale, sum_amount
from orderlake.functions.times import date_range, month_start, order_month, utc_date
from orderlake.operators.ranking import max_row_per_key
from orderlake.schema import CANCELLED, TOTAL
from orderlake.session import checkpoint_to_storage, get_shuffle_partitions
from orderlake.warehouse.merge import INGEST_ORDERING
from orderlake.warehouse.sales import (
    exclude_cancelled,
    aggregate_sales,
    sales_measures,
    summed_measures,
)
from orderlake.warehouse.star import with_product_attributes

_CUBE_DIMENSIONS = {
    "all_months": "order_month",
    "all_regions": "region",
    "all_categories": "category",
}
_MEDIAN_TYPE = "decimal(30,4)"

# A KLL sketch of this size has a normalized rank error of about 0.1%.
_SKETCH_SIZE = 2048


def sales_cube(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build a cube of sales and exact distinct customer counts over month, region and category.

    The ``all_`` flags distinguish subtotals from null dimension values. A distinct count would
    shuffle each customer once per subtotal, so each subtotal counts its customers' first rows instead.
    Sales are pre-aggregated, so no customer has more rows than the cube has cells.
    """
    customer_id = when(is_non_empty("customer_id"), col("customer_id")).alias(
        "customer_id"
    )
    categorised = with_product_attributes(orders, catalog, "category")
    customer_sales = aggregate_sales(
        categorised, order_month(), "region", "category", customer_id
    )
    # Set the partition count, or Spark coalesces these small partitions and each task sorts far more rows.
    repartitioned = customer_sales.repartition(
        get_shuffle_partitions(orders.sparkSession), "customer_id"
    )
    first_row_flags = _first_customer_row_flags()
    flagged = repartitioned.withColumns(
        {f"first_{gid}": is_first for gid, is_first in first_row_flags.items()}
    )
    first_in_subtotal = (
        when(F.grouping_id() == gid, col(f"first_{gid}")) for gid in first_row_flags
    )
    is_counted = isnotnull("customer_id") & coalesce(*first_in_subtotal, lit(True))
    grouping_flags = (
        grouping(name).cast("boolean").alias(flag)
        for flag, name in _CUBE_DIMENSIONS.items()
    )
    return (
        flagged.cube(*_CUBE_DIMENSIONS.values())
        .agg(
            *grouping_flags, *summed_measures(), count_if(is_counted).alias("customers")
        )
        .select(
            *_CUBE_DIMENSIONS,
            *_CUBE_DIMENSIONS.values(),
            "order_count",
            "units",
            "revenue",
            "customers",
        )
    )


def cancellation_rates(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the cancellation rate and lost revenue by month, region and category."""
    is_cancelled = col("order_status") == CANCELLED
    return (
        with_product_attributes(
            orders.filter(col("order_status").isNotNull()), catalog, "category"
        )
        .groupBy(order_month(), "region", "category")
        .agg(
            count("*").alias("orders"),
            count_if(is_cancelled).alias("cancelled"),
            (count_if(is_cancelled) / count("*")).alias("cancel_rate"),
            sum_amount(when(is_cancelled, col("order_total"))).alias("lost_revenue"),
        )
    )


def order_value_quantiles(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sale value by category and month.

    The sketch stores integer cents, so every estimate is the exact value of an actual sale.
    """
    cents = (col("order_total") * 100).cast("long")
    sketches = (
        with_product_attributes(exclude_cancelled(orders), catalog, "category")
        .groupBy("category", order_month())
        .agg(
            count("*").alias("order_count"),
            kll_sketch_agg_bigint(cents, _SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        estimate_cents = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (estimate_cents * lit(Decimal("0.01"))).cast(TOTAL)

    return sketches.withColumns(
        {f"p{p}": estimate_percentile(p) for p in (50, 90, 99)}
    ).drop("sketch")


def sales_as_of_month_ends(staged: DataFrame) -> DataFrame:
    """Compute point-in-time monthly sales as of the end of each month in which data was ingested.

    Instead of rerunning the merge for every month end, each order's last row per ingestion month
    gets a validity interval, and only the per-interval totals are exploded across month ends.
    """
    versions = staged.withColumn("since", month_start(utc_date("ingested_at")))
    valid_until = lead("since").over(Window.partitionBy("order_id").orderBy("since"))
    interval_totals = checkpoint_to_storage(
        max_row_per_key(versions, ["order_id", "since"], INGEST_ORDERING)
        .withColumns({"until": valid_until, "is_sale": is_sale(col("order_status"))})
        .groupBy("since", "until", "is_sale", order_month())
        .agg(*sales_measures())
    )
    close_month = col("close_month")
    return (
        interval_totals.filter("is_sale")
        .withColumn("closes", interval_totals.agg(collect_set("since")).scalar())
        .withColumn("close_month", explode("closes"))
        .filter(
            (close_month >= col("since"))
            & (col("until").isNull() | (close_month < col("until")))
        )
        .groupBy("close_month", "order_month")
        .agg(*summed_measures())
    )


def daily_revenue(orders: DataFrame) -> DataFrame:
    """Return each region's daily revenue from its first sale through its last, filling gaps with 0."""
    daily_sales = aggregate_sales(orders, "region", "order_date").filter(
        col("order_date").isNotNull()
    )
    next_sale_date = lead("order_date").over(_region_date_window())
    fill_end_date = coalesce(date_sub(next_sale_date, 1), "order_date")
    return (
        daily_sales.withColumn("through", fill_end_date)
        .withColumn("day", explode(date_range("order_date", "through")))
        .select(
            "region",
            col("day").alias("order_date"),
            to_amount(when(col("day") == col("order_date"), col("revenue"))).alias(
                "revenue"
            ),
        )
    )


def daily_trend(orders: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue per region, with 7-day and month-to-date sums and weekly growth."""
    week_window = _region_date_window().rowsBetween(-6, Window.currentRow)
    month_window = Window.partitionBy("region", month_start("order_date")).orderBy(
        "order_date"
    )
    previous_revenue_7d = lag("revenue_7d", 7).over(_region_date_window())
    growth = (col("revenue_7d") - previous_revenue_7d).cast(
        "double"
    ) / previous_revenue_7d.cast("double")
    return (
        daily_revenue(orders)
        .withColumn("revenue_7d", to_amount(F.sum("revenue").over(week_window)))
        .withColumn("month_to_date", to_amount(F.sum("revenue").over(month_window)))
        .withColumn("week_growth", when(previous_revenue_7d > 0, growth))
    )


def detect_daily_anomalies(
    orders: DataFrame, weeks: int = 8, mad_threshold: int = 5
) -> DataFrame:
    """Find days when a region's revenue is an outlier against the same weekday in preceding weeks.

    ``expected`` is the median of those days and ``spread`` is their median absolute deviation (MAD),
    so an earlier outlier does not mask a later one.
    """
    history = array(
        *(
            lag("revenue", 7 * n).over(_region_date_window())
            for n in range(weeks, 0, -1)
        )
    )
    revenue = col("revenue")
    expected = col("expected")
    mad = col("spread")
    return (
        daily_revenue(orders)
        .withColumn("earlier", history)
        .filter(get("earlier", 0).isNotNull())
        .withColumn("expected", _median(col("earlier"), weeks))
        .withColumn(
            "spread",
            _median(transform("earlier", lambda r: F.abs(r - expected)), weeks),
        )
        .filter((mad > 0) & (F.abs(revenue - expected) > mad_threshold * mad))
        .drop("earlier")
    )


def _first_customer_row_flags() -> dict[int, Column]:
    """Map each subtotal's grouping id to a flag marking each customer's first row per group.

    Each subtotal's grouping set is a prefix of some rotation of the three dimensions. In that sort
    order, a row is first if it differs from the previous row in any grouping column, so three sorts
    cover all seven subtotals.
    """
    dimensions = list(_CUBE_DIMENSIONS.values())
    flags = {}
    bitmasks = {name: 2**position for position, name in enumerate(reversed(dimensions))}
    for start in range(len(dimensions)):
        rotation = dimensions[start:] + dimensions[:start]
        customer_window = Window.partitionBy("customer_id").orderBy(*rotation)
        key_changed = lit(False)
        for prefix_length, name in enumerate(["customer_id", *rotation[:-1]]):
            key_changed = key_changed | ~lag(name).over(customer_window).eqNullSafe(
                col(name)
            )
            grouping_id = sum(
                bitmasks[dimension] for dimension in rotation[prefix_length:]
            )
            flags.setdefault(grouping_id, key_changed)
    return flags


def _region_date_window() -> WindowSpec:
    return Window.partitionBy("region").orderBy("order_date")


def _median(values: Column, size: int) -> Column:
    ordered = sort_array(values)
    return ((ordered[(size - 1) // 2] + ordered[size // 2]) * lit(Decimal("0.5"))).cast(
        _MEDIAN_TYPE
    )
