"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The
edge count never grows, and the number of iterations is logarithmic in path length. Each step is a
per-node minimum and a salted join, so no task has to hold a component or a node's neighbours.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from orderlake.operators.joins import lookup_join
from orderlake.session import checkpoint_to_storage


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node. A component's root is its smallest node.

    ``input_edges`` must have two non-null columns of the same type. Edge direction, duplicates and
    self-loops are ignored.
    """
    node_columns = input_edges.columns
    edges = _deduplicate_edges(
        input_edges.select(
            greatest(*node_columns).alias("high"), least(*node_columns).alias("low")
        )
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return checkpoint_to_storage(edges.filter(col("high") != col("low")).distinct())


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = lookup_join(edges, min_neighbours, ["low"], "left")
    return _deduplicate_edges(
        joined.select("high", coalesce("least", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _deduplicate_edges(
        joined.select(new_high.alias("high"), col("least").alias("low"))
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    node_stats = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or(col("end") == "high").alias("has_lesser")
    )
    return node_stats.filter(col("has_lesser") & (col("degree") > 1)).isEmpty()
