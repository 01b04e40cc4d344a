"""Utilities for merging and removing half-open ``(start, end)`` spans of a document."""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, collect_list, struct

from orderlake.llm.arrays import python_values, iter_struct_lists

Span = tuple[int, int]

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def merge(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def cut(text: bytes, spans: Iterable[Span]) -> bytes:
    """Remove the given spans from ``text``. The spans must be sorted and disjoint."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join([text[start:end] for start, end in zip(bounds[::2], bounds[1::2])])


def merge_spans() -> Column:
    """Aggregate a document's ``start`` and ``end`` columns into an array of merged spans."""

    @arrow_udf("array<struct<start: long, end: long>>")
    def merge_spans_udf(spans: pa.Array) -> pa.Array:
        return pa.array([merge(row) for row in iter_struct_lists(spans)], _SPANS_TYPE)

    return merge_spans_udf(collect_list(struct("start", "end")))


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with the given sorted, disjoint byte spans removed."""

    @arrow_udf("binary")
    def remove_spans_udf(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(cut, python_values(texts), iter_struct_lists(spans)), pa.binary()
        )

    return remove_spans_udf(text.cast("binary"), spans)
