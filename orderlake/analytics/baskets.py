"""Market basket analysis. An order has one product, so a basket is a customer's purchases in a day."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    size,
    sort_array,
)

from orderlake.functions.rules import is_non_empty
from orderlake.operators.cooccurrence import top_cooccurring_items
from orderlake.operators.joins import lookup_join
from orderlake.session import checkpoint_to_storage
from orderlake.warehouse.merge import union_sources
from orderlake.warehouse.sales import filter_customer_sales

_NO_RANK_LIMIT = 2**31 - 1


def build_baskets(orders: DataFrame) -> DataFrame:
    """Collect the distinct ``items`` per ``basket``. Array size is bounded by the product count."""
    basket_key = concat(col("order_date").cast("string"), "customer_id").alias("basket")
    sales = filter_customer_sales(orders).filter(is_non_empty("product_id"))
    return checkpoint_to_storage(
        sales.groupBy(basket_key).agg(collect_set("product_id").alias("items"))
    )


def find_frequently_bought_together(
    orders: DataFrame, top_n: int = 5, min_pair_count: int = 2
) -> DataFrame:
    """Return the top co-purchased products for each product, with each pair's confidence and lift."""
    baskets = build_baskets(orders)
    basket_count = baskets.count()
    confidence = col("together") / col("baskets")
    return top_cooccurring_items(baskets, top_n, min_pair_count).select(
        col("item").alias("product_id"),
        "position",
        col("other").alias("other_id"),
        "together",
        confidence.alias("confidence"),
        (confidence / (col("other_baskets") / basket_count)).alias("lift"),
    )


def find_frequent_itemsets(
    orders: DataFrame, min_baskets: int = 3, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find all itemsets of two or more products that meet ``min_baskets`` and ``min_support``.

    Itemsets are mined level by level. Each occurrence carries its basket's remaining items, pruned
    to those that sort later and form a frequent pair with every member. Even a basket containing
    the whole catalog therefore adds only one row per candidate, and no recursion is needed.
    """
    baskets = build_baskets(orders)
    basket_count = baskets.count()
    min_count = max(min_baskets, math.ceil(basket_count * min_support))
    pairs = top_cooccurring_items(baskets, _NO_RANK_LIMIT, min_count).filter(
        "item < other"
    )
    pair_lookup = checkpoint_to_storage(
        pairs.groupBy("item").agg(collect_list("other").alias("partners"))
    )

    empty_itemset = array().cast("array<string>").alias("items")
    occurrences = (
        baskets.filter(size("items") > 1)
        .groupBy(sort_array("items").alias("rest"))
        .agg(count("*").alias("baskets"))
        .select(empty_itemset, "rest", "baskets")
    )
    occurrences = _extend_itemsets(occurrences)
    levels = []
    while not levels or not levels[-1].isEmpty():
        pruned = lookup_join(occurrences, pair_lookup, ["item"]).select(
            "items", array_intersect("rest", "partners").alias("rest"), "baskets"
        )
        candidates = _extend_itemsets(
            checkpoint_to_storage(pruned.filter(size("rest") > 0))
        )
        support_counts = candidates.groupBy("items").agg(
            F.sum("baskets").alias("baskets")
        )
        levels.append(
            checkpoint_to_storage(support_counts.filter(col("baskets") >= min_count))
        )
        occurrences = lookup_join(
            candidates, levels[-1].select("items"), ["items"], "semi"
        )
    return union_sources(*levels).select(
        array_join("items", "|").alias("products"),
        size("items").alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


def _extend_itemsets(occurrences: DataFrame) -> DataFrame:
    """Explode ``rest`` into one row per ``item`` and append that item to the itemset."""
    exploded = occurrences.withColumn("item", explode("rest"))
    return exploded.withColumn("items", array_append("items", col("item")))
