"""Link counts and connected components of a similarity join, without materializing every pair.

Items are deduplicated first. Each remaining item belongs to a few candidate *groups* and is
compared with their other members. A large group is split into blocks, and each pair of blocks is a
*tile* of bounded size. A tile outputs only per-item link counts and a spanning forest.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from orderlake.llm.arrays import positions_by_label
from orderlake.llm.frames import join_counted, stored_step
from orderlake.operators.components import find_connected_components
from orderlake.session import checkpoint_to_storage, get_shuffle_partitions

BLOCK_ITEMS = 1024

# Takes the payloads of two blocks (or one block twice); returns a boolean matrix of linked pairs.
Comparator = Callable[[pa.Array, pa.Array], np.ndarray]


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Return ``(digest, key, count)`` with the smallest key and item count per non-null digest."""
    grouped = items.filter(col("digest").isNotNull()).groupBy("digest")
    return checkpoint_to_storage(
        grouped.agg(F.min("key").alias("key"), count("*").alias("count"))
    )


@stored_step
def link_groups(
    members: DataFrame, compare: Comparator, memory_share: Column
) -> DataFrame:
    """Compare checkpointed ``(key, copies, groups, payload)`` rows within each of their groups.

    ``memory_share`` is the fraction of a block's memory that a row uses. Returns
    ``(key, n_links, root)`` for each tile in which an item has links. A pair is counted only in the
    lowest-numbered group that contains both items.
    """
    exploded = members.withColumn("group", explode("groups"))
    n_blocks = ceil(F.sum(ceil(memory_share * BLOCK_ITEMS)) / BLOCK_ITEMS)
    group_sizes = exploded.groupBy("group").agg(
        count("*").alias("count"), least(count("*"), n_blocks).alias("blocks")
    )
    tiled = (
        join_counted(
            exploded, checkpoint_to_storage(group_sizes.filter("count > 1")), "group"
        )
        .withColumn("block", pmod(xxhash64("key"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("count", "blocks", "other")
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, compare)

    tile_cols = ["group", "low", "high"]
    shuffled = tiled.repartition(
        get_shuffle_partitions(members.sparkSession), *tile_cols
    )
    return shuffled.groupBy(*tile_cols).applyInArrow(
        link_tile, "key long, n_links long, root long"
    )


def assign_components(
    items: DataFrame, digest_groups: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id`` to checkpointed ``(key, digest)`` rows.

    Exact duplicates are linked to each other, and an item with a null digest has no links.
    """
    roots = find_connected_components(links.select("key", "root")).withColumnRenamed(
        "node", "key"
    )
    link_counts = links.groupBy("key").agg(F.sum("n_links").alias("n_links"))
    labels = digest_groups.join(link_counts, "key", "left").join(roots, "key", "left")
    labels = labels.select(
        "digest",
        "count",
        (coalesce("n_links", lit(0)) + col("count") - 1).alias("n_links"),
        coalesce("root", "key").alias("component_id"),
    )
    singletons = items.filter(col("digest").isNull()).withColumns(
        {"n_links": lit(0).cast("long"), "component_id": col("key")}
    )
    labelled = join_counted(items, checkpoint_to_storage(labels), "digest").drop(
        "count"
    )
    return labelled.unionByName(singletons).drop("digest")


def _link_tile(tile: pa.Table, compare: Comparator) -> pa.Table:
    group, low, high = (tile[name][0].as_py() for name in ("group", "low", "high"))
    tile = tile.sort_by([("block", "ascending"), ("key", "ascending")])
    keys = tile["key"].to_numpy()
    copies = tile["copies"].to_numpy()
    payloads = tile["payload"].combine_chunks()

    adjacency = np.zeros((len(keys), len(keys)), bool)
    split = np.count_nonzero(tile["block"].to_numpy() == low)
    if low == high:
        adjacency = np.triu(compare(payloads, payloads), 1)
    elif 0 < split < len(keys):
        adjacency[:split, split:] = compare(payloads[:split], payloads[split:])
    adjacency |= adjacency.T

    groups = tile["groups"].combine_chunks()
    group_ids = groups.flatten().to_numpy()
    row_idx = pc.list_parent_indices(groups).to_numpy()
    if (is_lower := group_ids < group).any():
        row_idx = row_idx[is_lower]
        labels = np.unique(group_ids[is_lower], return_inverse=True)[1]
        for _, idx in positions_by_label(labels):
            adjacency[np.ix_(row_idx[idx], row_idx[idx])] = False

    n_links = np.einsum("ij,j->i", adjacency, copies)
    has_link = n_links > 0
    roots = _find_component_roots(adjacency, keys)
    return pa.table(
        {"key": keys[has_link], "n_links": n_links[has_link], "root": roots[has_link]}
    )


def _find_component_roots(adjacency: np.ndarray, keys: np.ndarray) -> np.ndarray:
    roots = keys.copy()
    unvisited = adjacency.any(axis=1)
    for start in np.argsort(keys):
        frontier = [start] if unvisited[start] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = keys[start], False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
