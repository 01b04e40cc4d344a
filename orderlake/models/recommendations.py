"""Product recommendations based on category affinity and product popularity.

A customer is modelled as picking a category in proportion to the products they have bought in it,
then a product by its popularity there; occasionally they pick from the whole catalog instead. Each
``shelf`` (a category or the whole catalog) has one ranking for all customers, so a customer's top
products are always among the highest-ranked unpurchased ones in those rankings. This gives exact
results without scoring every customer against the whole catalog.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    when,
)

from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import top_n_per_key
from orderlake.operators.sequences import OrderedGroups
from orderlake.session import checkpoint_to_storage
from orderlake.warehouse.sales import filter_customer_sales

_ALL_CATEGORIES = "all"


def recommend_products(
    orders: DataFrame,
    catalog: DataFrame,
    cutoff: date,
    top_n: int = 10,
    prior_weight: float = 2.0,
) -> DataFrame:
    """Return the top unpurchased catalog products for each customer with sales before ``cutoff``.

    Catalog-wide popularity acts as a prior worth ``prior_weight`` purchased products.
    """
    history = filter_customer_sales(orders).filter(col("order_date") < cutoff)
    purchases = checkpoint_to_storage(
        history.select("customer_id", "product_id").distinct()
    )
    rankings = checkpoint_to_storage(_rank_by_popularity(purchases, catalog))

    purchased_count = size("taken")
    candidate_ranks = F.slice(
        array_except(sequence(lit(1), purchased_count + top_n), "taken"), 1, top_n
    )
    # All later steps group by customer, and skew is bounded at one row per customer and product.
    by_customer = purchases.repartition("customer_id")
    candidates = (
        lookup_join(
            by_customer, rankings.select("product_id", "shelf", "rank"), ["product_id"]
        )
        .groupBy("customer_id", "shelf")
        .agg(collect_list("rank").alias("taken"))
        .select(
            "customer_id",
            "shelf",
            when(col("shelf") == _ALL_CATEGORIES, 0)
            .otherwise(purchased_count)
            .alias("liking"),
            explode(candidate_ranks).alias("rank"),
        )
    )
    total_purchases = rankings.agg(F.max("shelf_buyers")).scalar()
    affinity = col("liking") / col("shelf_buyers") + prior_weight / col("all_purchases")
    scored = (
        lookup_join(candidates, rankings, ["shelf", "rank"])
        .withColumn("all_purchases", total_purchases)
        .groupBy("customer_id", "product_id")
        .agg(F.max(col("buyers") * affinity).alias("score"))
    )
    recommendations = top_n_per_key(
        scored, ["customer_id"], [desc("score"), "product_id"], top_n
    )
    return recommendations.select("customer_id", "position", "product_id", "score")


def _rank_by_popularity(purchases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rank every catalog product by buyer count, within its category and across the catalog."""
    buyer_counts = purchases.groupBy("product_id").agg(count("*").alias("buyers"))
    ranking_groups = array(
        lit(_ALL_CATEGORIES), concat_ws(" ", lit("category"), "category")
    )
    products = (
        catalog.join(buyer_counts, "product_id", "left")
        .fillna({"buyers": 0})
        .select("product_id", "buyers", explode(ranking_groups).alias("shelf"))
        .withColumn("obscurity", -col("buyers"))
    )
    ranked = OrderedGroups.of(products, ["shelf"], ["obscurity", "product_id"]).running(
        totals={"rank": lit(1)}, overall={"shelf_buyers": col("buyers")}
    )
    return (
        ranked.to_frame().withColumn("rank", col("rank").cast("int")).drop("obscurity")
    )
