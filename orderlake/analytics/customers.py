"""Customer analytics. A guest account can be a hot key, so no single task processes all its rows."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc_nulls_last,
    first,
    lit,
    months_between,
    unix_date,
)

from orderlake.functions.rules import to_amount, is_non_empty, sum_amount
from orderlake.functions.times import order_month
from orderlake.operators.components import find_connected_components
from orderlake.operators.joins import lookup_join
from orderlake.operators.quantiles import exact_quantiles
from orderlake.operators.ranking import top_n_per_key
from orderlake.operators.sequences import OrderedGroups
from orderlake.session import checkpoint_to_storage
from orderlake.warehouse.merge import latest_by_ingest
from orderlake.warehouse.sales import customer_lifetime_value, filter_customer_sales

_RECENT_ORDER_COLUMNS = (
    "order_id",
    "product_id",
    "order_status",
    "order_total",
    "region",
    "created_at",
)


def get_recent_orders(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each customer's latest orders of any status. Same-day orders are ranked separately."""
    latest_first = [desc_nulls_last("created_at"), desc_nulls_last("order_id")]
    customer_orders = orders.filter(is_non_empty("customer_id"))
    recent_orders = top_n_per_key(customer_orders, ["customer_id"], latest_first, top_n)
    return recent_orders.select("customer_id", "position", *_RECENT_ORDER_COLUMNS)


def order_sequence(orders: DataFrame) -> DataFrame:
    """Number each customer's sales, adding days since the previous sale and cumulative spend."""
    sort_keys = ["order_date", "created_at", "order_id"]
    sales = filter_customer_sales(orders).select(
        "customer_id", *sort_keys, "order_total"
    )
    history = OrderedGroups.of(sales, ["customer_id"], sort_keys).running(
        totals={"order_no": lit(1), "value_to_date": col("order_total")},
        previous={"previous_date": col("order_date")},
    )
    return history.to_frame().select(
        "customer_id",
        "order_no",
        "order_id",
        "order_date",
        datediff("order_date", "previous_date").alias("days_since_previous"),
        to_amount(col("value_to_date")).alias("value_to_date"),
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute monthly retention and cumulative revenue per customer, by first-purchase month."""
    active_months = (
        filter_customer_sales(orders)
        .groupBy("customer_id", order_month())
        .agg(F.sum("order_total").alias("revenue"))
        .withColumn(
            "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = months_between("order_month", "cohort_month").cast("int")
    cohorts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(count("*").alias("active_customers"), sum_amount("revenue").alias("revenue"))
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cohort_window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
        (F.sum("revenue").over(cohort_window).cast("double") / cohort_size).alias(
            "value_per_customer"
        ),
    )


def rfm_measures(orders: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value as of the latest sale overall."""
    customers = checkpoint_to_storage(
        filter_customer_sales(orders)
        .groupBy("customer_id")
        .agg(
            F.max("order_date").alias("last_date"),
            count("*").alias("order_count"),
            F.sum("order_total").alias("lifetime_value"),
        )
    )
    as_of_day = customers.agg(unix_date(F.max("last_date"))).first()[0] or 0
    recency_days = (as_of_day - unix_date("last_date")).alias("recency_days")
    return customers.select(
        "customer_id", recency_days, "order_count", "lifetime_value"
    )


def rfm_scores(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each RFM measure from 1 to ``num_buckets`` by the fraction of strictly worse customers.

    A score is one plus the number of exact quantiles the customer exceeds, so equal values get
    equal scores and no global ranking is needed.
    """
    customers = rfm_measures(orders)
    metrics = {
        "recency_score": to_amount(-col("recency_days")),
        "frequency_score": to_amount(col("order_count")),
        "value_score": col("lifetime_value"),
    }
    probabilities = {
        f"bound_{bucket}": Fraction(bucket, num_buckets)
        for bucket in range(1, num_buckets)
    }
    unpivoted = customers.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    quantiles = exact_quantiles(unpivoted, ["score"], "merit", probabilities)
    bounds = {row.score: row for row in quantiles.collect()}

    def compute_score(name: str) -> Column:
        exceeded = (
            metrics[name] > bounds[name][bound] for bound in probabilities if bounds
        )
        return sum((flag.cast("int") for flag in exceeded), lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def resolve_customer_identities(staged: DataFrame) -> DataFrame:
    """Group customer ids linked transitively by shared orders, using the smallest as ``group_id``."""
    aliases = _find_customer_aliases(staged)
    group_sizes = aliases.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members = lookup_join(aliases, group_sizes, ["group_id"]).unionByName(
        group_sizes.withColumn("customer_id", col("group_id"))
    )
    return (
        staged.filter(is_non_empty("customer_id"))
        .select("customer_id")
        .distinct()
        .join(members, "customer_id", "left")
        .withColumn("group_id", coalesce("group_id", "customer_id"))
        .fillna({"group_size": 1})
    )


def identity_lifetime_value(staged: DataFrame) -> DataFrame:
    """Compute lifetime value for each group from :func:`resolve_customer_identities`.

    ``buying_ids`` is the number of customer ids in the group that have sales.
    """
    return (
        customer_lifetime_value(latest_by_ingest(staged))
        .filter(is_non_empty("customer_id"))
        .join(_find_customer_aliases(staged), "customer_id", "left")
        .groupBy(coalesce("group_id", "customer_id").alias("group_id"))
        .agg(
            count("*").alias("buying_ids"),
            F.sum("order_count").alias("order_count"),
            sum_amount("lifetime_value").alias("lifetime_value"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )


def _find_customer_aliases(staged: DataFrame) -> DataFrame:
    """Return ``(customer_id, group_id)`` for every id except the smallest in its group.

    Edges link each customer id on an order to the smallest one, rather than linking all pairs.
    """
    customer_orders = staged.filter(
        is_non_empty("order_id") & is_non_empty("customer_id")
    )
    shared_orders = checkpoint_to_storage(
        customer_orders.groupBy("order_id")
        .agg(
            F.min("customer_id").alias("least"), F.max("customer_id").alias("greatest")
        )
        .filter(col("least") != col("greatest"))
        .drop("greatest")
    )
    edges = lookup_join(customer_orders, shared_orders, ["order_id"]).select(
        "customer_id", "least"
    )
    return find_connected_components(edges).toDF("customer_id", "group_id")
