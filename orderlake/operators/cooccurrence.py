"""Exact top-N item co-occurrence counts, without exploding baskets into item pairs.

The counts are the matrix product of the basket-item table with itself, computed in tiles. Items
are hashed into blocks of a target size, each basket becomes one short array per block it touches,
and a task counts the pairs between the arrays of two blocks. When all items fit in one block, a
basket of any size is a single row. Tiles with many baskets are split across tasks.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from orderlake.operators.joins import lookup_join
from orderlake.operators.projection import repartition_by_columns
from orderlake.operators.ranking import top_n_per_key
from orderlake.session import checkpoint_to_storage, get_shuffle_partitions

_TILE_KEYS = ["block", "other_block"]
_TASK_KEYS = [*_TILE_KEYS, "tasks", "task"]
_CELL_KEYS = ["block", "slot", "other_block", "other_slot"]
_DENSE_MAX_CELLS_PER_PAIR = 16


def top_cooccurring_items(
    baskets: DataFrame,
    count: int,
    min_support: int = 1,
    block_size: int = 2048,
    baskets_per_task: int = 20_000,
) -> DataFrame:
    """Return the top ``count`` co-occurring items for each item.

    Each input row has a ``basket`` id and a set of ``items``. In the result, ``position`` ranks the
    ``other`` items by their number of shared baskets (``together``), with ties going to the lower
    item. ``baskets`` and ``other_baskets`` count the baskets containing each of the two items.
    """
    item = explode("items").alias("item")
    item_counts = (
        baskets.select(item).groupBy("item").agg(F.count("*").alias("baskets"))
    )
    frequent_items = checkpoint_to_storage(
        item_counts.filter(col("baskets") >= min_support)
    )
    num_blocks = max(1, math.ceil(frequent_items.count() / block_size))
    # Slots are assigned in item order, so a tile can break ties without the item values.
    slot = row_number().over(Window.partitionBy("block").orderBy("item")) - 1
    item_blocks = frequent_items.withColumn(
        "block", pmod(F.hash("item"), lit(num_blocks))
    )
    item_index = checkpoint_to_storage(item_blocks.withColumn("slot", slot))
    other_item_index = item_index.toDF(
        "other", "other_baskets", "other_block", "other_slot"
    )
    width = (item_index.agg(F.max("slot")).first()[0] or 0) + 1

    def count_tile_pairs(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        block, other_block, num_tasks, _ = (value.as_py() for value in key)
        rows, columns, counts = _count_cells(batches, width)
        if block == other_block:
            rows, columns, counts = (
                values[rows != columns] for values in (rows, columns, counts)
            )
        orientations = {
            (block, other_block): (rows, columns),
            (other_block, block): (columns, rows),
        }
        for block_pair, cells in orientations.items():
            # Partial counts must all be kept. Final counts can be pruned to each row's top N.
            selected = (
                slice(None)
                if num_tasks > 1
                else _select_top_cells(*cells, counts, count, min_support)
            )
            yield _build_cell_batch(
                *block_pair, *(values[selected] for values in (*cells, counts))
            )

    basket_items = baskets.filter(size("items") > 1).select("basket", item)
    tile_inputs = _assign_tile_tasks(
        lookup_join(basket_items, item_index, ["item"]), num_blocks, baskets_per_task
    )
    pair_counts = (
        repartition_by_columns(tile_inputs, *_TASK_KEYS)
        .groupBy(*_TASK_KEYS)
        .applyInArrow(
            count_tile_pairs,
            ", ".join(f"{name} long" for name in (*_CELL_KEYS, "together")),
        )
        .groupBy(*_CELL_KEYS)
        .agg(F.sum("together").alias("together"))
        .filter(col("together") >= min_support)
        .join(other_item_index, ["other_block", "other_slot"])
    )
    top_pairs = top_n_per_key(
        pair_counts, ["block", "slot"], [desc("together"), "other"], count
    )
    return top_pairs.join(item_index, ["block", "slot"]).drop(*_CELL_KEYS)


def _assign_tile_tasks(
    indexed_items: DataFrame, num_blocks: int, baskets_per_task: int
) -> DataFrame:
    """Return one row per basket and tile, with the slots on both axes and the assigned task."""
    basket_blocks = checkpoint_to_storage(
        indexed_items.groupBy("basket", "block").agg(
            collect_list("slot").alias("slots")
        )
    )
    has_pairs = size("slots") > 1
    tile_inputs = basket_blocks.filter(has_pairs).selectExpr(
        "*", "block AS other_block", "slots AS other_slots"
    )
    if num_blocks > 1:
        block_pairs = basket_blocks.join(
            basket_blocks.toDF("basket", "other_block", "other_slots"), "basket"
        )
        tile_inputs = tile_inputs.unionByName(block_pairs.filter("block < other_block"))
    max_tasks = lit(get_shuffle_partitions(indexed_items.sparkSession))
    num_tasks = least(ceil(F.count("*") / baskets_per_task), max_tasks).alias("tasks")
    hot_tiles = checkpoint_to_storage(
        tile_inputs.groupBy(*_TILE_KEYS).agg(num_tasks).filter(col("tasks") > 1)
    )
    return (
        tile_inputs.join(hot_tiles, _TILE_KEYS, "left")
        .fillna({"tasks": 1})
        .withColumn("task", pmod(xxhash64("basket"), "tasks"))
        .drop("basket")
    )


def _count_cells(
    batches: Iterator[pa.RecordBatch], width: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices, column indices and counts of a tile's non-zero cells.

    A dense matrix is allocated only for tiles with many pairs.
    """
    matrix = None
    pending = [np.zeros(0, np.int64)]
    num_pairs = 0
    for batch in batches:
        for cells in _generate_pair_indices(
            batch["slots"], batch["other_slots"], width
        ):
            pending.append(cells)
            num_pairs += len(cells)
            if num_pairs > width * width // _DENSE_MAX_CELLS_PER_PAIR:
                matrix = np.zeros(width * width, np.int64) if matrix is None else matrix
                np.add.at(matrix, np.concatenate(pending), 1)
                pending = []
    if matrix is None:
        cells, counts = np.unique(np.concatenate(pending), return_counts=True)
    else:
        cells = np.flatnonzero(matrix)
        counts = matrix[matrix > 0]
    return *np.divmod(cells, width), counts


def _generate_pair_indices(
    rows: pa.ListArray, columns: pa.ListArray, width: int
) -> Iterator[np.ndarray]:
    """Yield flat cell indices for the Cartesian product of each basket's rows and columns.

    Large baskets are processed individually, and small ones in a single vectorized pass.
    """
    is_large = (
        rows.value_lengths().to_numpy() * columns.value_lengths().to_numpy() > 256
    )
    for basket in np.flatnonzero(is_large):
        row_offsets = rows[basket].values.to_numpy().astype(np.int64) * width
        yield np.add.outer(row_offsets, columns[basket].values.to_numpy()).ravel()
    rows = rows.filter(~is_large)
    columns = columns.filter(~is_large)
    pair_columns = columns.take(pc.list_parent_indices(rows))
    pair_rows = rows.flatten().take(pc.list_parent_indices(pair_columns))
    yield pair_rows.to_numpy().astype(
        np.int64
    ) * width + pair_columns.flatten().to_numpy()


def _select_top_cells(
    rows: np.ndarray,
    columns: np.ndarray,
    counts: np.ndarray,
    count: int,
    min_support: int,
) -> np.ndarray:
    candidates = np.flatnonzero(counts >= min_support)
    order = candidates[
        np.lexsort((columns[candidates], -counts[candidates], rows[candidates]))
    ]
    return order[
        np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < count
    ]


def _build_cell_batch(
    block: int,
    other_block: int,
    slots: np.ndarray,
    other_slots: np.ndarray,
    counts: np.ndarray,
) -> pa.RecordBatch:
    columns = [
        np.full_like(slots, block),
        slots,
        np.full_like(slots, other_block),
        other_slots,
    ]
    return pa.record_batch([*columns, counts], [*_CELL_KEYS, "together"])
