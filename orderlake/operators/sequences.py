"""Running totals and lag/lead values over groups of any size.

A window sends each group to a single task, which fails for skewed groups such as a shared customer
account, or for a global ranking. This module samples the data to find large groups, splits them
into chunks, and runs the windows within each chunk. Only one row per chunk is carried across chunk
boundaries, and the number of chunks is bounded.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from orderlake.operators.joins import isin_bulk, null_safe_join
from orderlake.session import checkpoint_to_storage, get_shuffle_partitions

NamedColumns = Mapping[str, Column]

LEAST_PIECE_ROWS = 20_000

_CHUNKS_PER_PARTITION = 8
_MAX_CHUNKS = 8192
_SAMPLES_PER_CHUNK = 10


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and ordered ascending by ``order``, with nulls first."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    cut_groups: frozenset[int]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        like: DataFrame | None = None,
    ) -> Self:
        """Group and order ``df``, splitting large groups into chunks.

        ``order`` must be unique within a group. Empty ``keys`` means a single global group. ``df``
        is checkpointed and sampled, unless ``like`` provides a similarly distributed table to
        sample instead. Sampling affects only the partition balance, never the result.
        """
        if like is None:
            df = like = checkpoint_to_storage(df)
        group_hash = xxhash64(lit(0), *keys).alias("_group")
        sort_keys = like.select(group_hash, *order)
        split_points = _find_split_points(sort_keys)
        split_groups = frozenset(point.group for point in split_points)

        chunk_id = lit(0)
        if split_points:
            bounds_json = lit(f"[{','.join(point.place for point in split_points)}]")
            bounds = sort_array(from_json(bounds_json, ArrayType(sort_keys.schema)))
            range_index = _bisect_right(
                struct(*sort_keys.columns), bounds, len(split_points)
            )
            chunk_id = when(isin_bulk("_group", split_groups), range_index).otherwise(0)
        return cls(
            df.select("*", group_hash).withColumn("_piece", chunk_id),
            keys,
            order,
            split_groups,
        )

    def running(
        self,
        totals: NamedColumns | None = None,
        overall: NamedColumns | None = None,
        previous: NamedColumns | None = None,
        following: NamedColumns | None = None,
    ) -> Self:
        """Add window columns. Each argument maps output column names to input expressions.

        ``totals`` sums a non-null value from the group's first row through the current row, and
        ``overall`` sums it over the whole group. ``previous`` and ``following`` give the nearest
        non-null value before and after the current row.
        """
        totals, overall = totals or {}, overall or {}
        previous, following = previous or {}, following or {}
        sum_cols = {**totals, **overall}
        value_cols = {**sum_cols, **previous, **following}
        df = self.rows.withColumns(value_cols)
        group_keys = ["_group", *self.keys]

        def build_window_columns(
            window: WindowSpec, frame_end: int
        ) -> dict[str, Column]:
            running_frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
            full_frame = window.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
            return {
                **{name: F.sum(name).over(running_frame) for name in totals},
                **{name: F.sum(name).over(full_frame) for name in overall},
                **{
                    name: expr(f"lag(`{name}`) IGNORE NULLS").over(window)
                    for name in previous
                },
                **{
                    name: expr(f"lead(`{name}`) IGNORE NULLS").over(window)
                    for name in following
                },
            }

        chunk_window = Window.partitionBy(*group_keys, "_piece").orderBy(*self.order)
        per_chunk_df = df.withColumns(
            build_window_columns(chunk_window, frame_end=Window.currentRow)
        )
        if not self.cut_groups:
            return replace(self, rows=per_chunk_df)

        def sort_key_if_not_null(name: str) -> Column:
            return when(col(name).isNotNull(), struct(*self.order))

        carry_df = (
            df.filter(isin_bulk("_group", self.cut_groups))
            .groupBy(*group_keys, "_piece")
            .agg(
                *(F.sum(name).alias(name) for name in sum_cols),
                *(
                    max_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in previous
                ),
                *(
                    min_by(name, sort_key_if_not_null(name)).alias(name)
                    for name in following
                ),
            )
            .withColumns(
                build_window_columns(
                    Window.partitionBy(*group_keys).orderBy("_piece"), frame_end=-1
                )
            )
            .select(*group_keys, "_piece", struct(*value_cols).alias("_carried"))
        )
        carry = col("_carried")
        merged_df = null_safe_join(
            per_chunk_df, broadcast(carry_df), [*group_keys, "_piece"], "left"
        ).withColumns(
            {
                **{name: col(name) + coalesce(carry[name], lit(0)) for name in totals},
                **{name: coalesce(carry[name], name) for name in overall},
                **{
                    name: coalesce(name, carry[name])
                    for name in (*previous, *following)
                },
            }
        )
        return replace(self, rows=merged_df.drop("_carried"))

    def changes_of(self, column: str) -> Self:
        """Keep only the first of consecutive rows with the same non-null value in ``column``."""
        lagged_df = self.running(previous={"_before": col(column)}).rows
        changes_df = lagged_df.filter(~col(column).eqNullSafe(col("_before")))
        return replace(self, rows=changes_df.drop("_before"))

    def to_frame(self) -> DataFrame:
        return self.rows.drop("_group", "_piece")


def _find_split_points(sort_keys: DataFrame) -> list[Row]:
    """Return the split points of groups larger than one chunk.

    Each row holds the group hash in ``group`` and the JSON-encoded sort key in ``place``.
    """
    num_chunks = min(
        _CHUNKS_PER_PARTITION * get_shuffle_partitions(sort_keys.sparkSession),
        _MAX_CHUNKS,
    )
    total_rows = sort_keys.count()
    rows_per_chunk = max(
        math.ceil(total_rows / num_chunks), LEAST_PIECE_ROWS, _SAMPLES_PER_CHUNK
    )
    if total_rows <= rows_per_chunk:
        return []
    sample = (
        sort_keys.sample(_SAMPLES_PER_CHUNK / rows_per_chunk, seed=0)
        .orderBy(*sort_keys.columns)
        .limit(2 * _SAMPLES_PER_CHUNK * num_chunks)
        .select(col("_group").alias("group"), to_json(struct("*")).alias("place"))
        .collect()
    )
    group_samples = (list(rows) for _, rows in groupby(sample, lambda row: row.group))
    return [
        point
        for rows in group_samples
        for point in rows[_SAMPLES_PER_CHUNK::_SAMPLES_PER_CHUNK]
    ]


def _bisect_right(value: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the sorted ``bounds`` that are at most ``value``, using binary search."""

    def advance(index: Column, stride: Column) -> Column:
        can_advance = get(bounds, index + stride - 1) <= value
        return when(can_advance, index + stride).otherwise(index)

    strides = [2**power for power in reversed(range(num_bounds.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
