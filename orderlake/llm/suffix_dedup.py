"""Exact substring deduplication using a distributed sparse suffix array.

1. Each window of ``min_length`` bytes has a content-defined anchor, so identical windows select
   the same one. Only suffixes that start at an anchor whose bytes are repeated are sorted.
2. Each task sorts a batch of suffixes, each truncated at the end of its last window, and emits one
   front-coded run per bucket. Suffixes are bucketed by their leading bytes.
3. Each bucket merges its runs with a loser tree, which yields its suffix array and LCP array.
4. A window is a duplicate if two suffixes match both from the anchor onward, according to the LCP
   array, and on the bytes before the anchor, which are shuffled along with each suffix.

Hashes are only used to select anchors and buckets. Matching compares bytes, so the result is exact.
"""

import struct
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, collect_list, expr, when

from orderlake.llm.arrays import (
    combine_hashes,
    get_binary_buffers,
    mix64,
    python_values,
    run_starts,
    slide,
    iter_struct_lists,
    split_batches_by_text_size,
)
from orderlake.llm.frames import (
    KeyedRows,
    join_counted,
    spark_schema,
    stored_step,
    task_count,
    text_or_empty,
)
from orderlake.llm.loser_tree import front_code, merge_runs
from orderlake.llm.minimizers import find_anchors
from orderlake.llm.spans import merge_spans, remove_spans
from orderlake.session import checkpoint_to_storage

_ANCHORS_SCHEMA = (
    "key long, hash long, position int, back int, ahead int, periodic_bytes int"
)
_SUFFIX_TYPE = pa.struct(
    {
        "shared": pa.int32(),
        "rest": pa.binary(),
        "before": pa.binary(),
        "copies": pa.int32(),
        "places": pa.binary(),
    }
)
_RUNS_SCHEMA = spark_schema(
    pa.schema({"bucket": pa.int32(), "run": pa.list_(_SUFFIX_TYPE)})
)

# A (document key, byte offset) pair.
_POSITION_FORMAT = "<qq"
_POSITIONS_PER_ENTRY = 8
_SUFFIXES_PER_BUCKET = 60_000
_SUFFIXES_PER_SORT = 100_000


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 200, crowded_above: int = 200_000
) -> DataFrame:
    """Add ``removed``, the merged ``(start, end)`` spans of repeated bytes, and ``kept_bytes``.

    A UTF-8 byte is removed if it lies in a substring of ``min_length`` bytes that also occurs at
    another position in any document. All occurrences are removed, so duplicate rows lose their
    entire text unless it is shorter than ``min_length``. Null and empty texts keep no bytes. Spans
    may split a multi-byte character, so ``kept_bytes`` is binary.

    ``crowded_above`` is a skew threshold and affects only the execution plan. The windows of any
    anchor that occurs more often are sorted individually, which spreads them across all buckets.
    """
    if min_length < 1:
        raise ValueError("min_length must be positive")
    corpus = KeyedRows(docs)
    repeated_spans = _repeated_spans(corpus.texts(), min_length, crowded_above)
    return (
        corpus.attach(repeated_spans)
        .withColumn("removed", coalesce("removed", array()))
        .withColumn("kept_bytes", remove_spans(text_or_empty(), col("removed")))
    )


@stored_step
def _repeated_spans(
    texts: DataFrame, window_size: int, crowded_above: int
) -> DataFrame:
    is_skewed = col("count") > crowded_above
    anchors = _recurring_anchors(texts, window_size).withColumn("crowded", is_skewed)
    suffixes_per_anchor = when(
        col("crowded"), expr("back + ahead + 1") - window_size
    ).otherwise(1)
    num_suffixes = anchors.agg(F.sum(suffixes_per_anchor)).first()[0] or 0
    num_buckets = task_count(texts.sparkSession, num_suffixes, _SUFFIXES_PER_BUCKET)

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts in _deduplicate_contexts(batches, window_size):
            yield _build_sorted_runs(contexts, window_size, num_buckets)

    def merge_bucket(runs: pa.Table) -> pa.Table:
        return _merge_bucket(runs["run"].combine_chunks(), window_size)

    doc_anchors = anchors.groupBy("key").agg(
        collect_list(F.struct("position", "back", "ahead", "crowded")).alias("anchors")
    )
    runs = (
        texts.join(doc_anchors, "key")
        .mapInArrow(sort_runs, _RUNS_SCHEMA)
        .repartition(num_buckets, "bucket")
    )
    spans = runs.groupBy("bucket").applyInArrow(
        merge_bucket, "key long, start long, end long"
    )
    periodic_spans = anchors.where("periodic_bytes > 0").selectExpr(
        "key", "position - back", "position - back + periodic_bytes"
    )
    return (
        spans.union(periodic_spans).groupBy("key").agg(merge_spans().alias("removed"))
    )


def _anchor_length(window_size: int) -> int:
    return max(window_size // 4, 1)


@stored_step
def _recurring_anchors(texts: DataFrame, window_size: int) -> DataFrame:
    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_anchor_batch(batch, window_size)
            for batch in split_batches_by_text_size(batches)
        )

    anchors = checkpoint_to_storage(texts.mapInArrow(extract_anchors, _ANCHORS_SCHEMA))
    occurrences = F.sum(when(col("periodic_bytes") > 0, 2).otherwise(1))
    counts = anchors.groupBy("hash").agg(occurrences.alias("count"))
    return join_counted(
        anchors, checkpoint_to_storage(counts.where("count > 1")), "hash"
    ).drop("hash")


def _build_anchor_batch(batch: pa.RecordBatch, window_size: int) -> pa.RecordBatch:
    """Return each anchor with its *context*: the bytes its windows cover ``back`` and ``ahead``.

    Periodic text has one anchor per period, all with the same context. Only the first is emitted,
    with ``periodic_bytes`` set to the length of the span they cover, which is known to be repeated.
    """

    def hash_kmers(data: np.ndarray) -> np.ndarray:
        return mix64(
            slide(data.astype(np.uint64), _anchor_length(window_size), combine_hashes)
        )

    data, offsets = get_binary_buffers(batch["text"])
    rows, hashes, positions, first_window, last_window = find_anchors(
        data, offsets, window_size, hash_kmers
    )
    back = positions - first_window
    ahead = last_window + window_size - positions
    ends = last_window + window_size

    is_run_start = np.zeros(len(rows), bool)
    is_run_start[run_starts(rows, hashes, back, ahead)] = True
    candidates = np.flatnonzero(~is_run_start)
    bounds = np.stack(
        [
            first_window[candidates - 1],
            ends[candidates - 1],
            first_window[candidates],
            ends[candidates],
        ]
    )
    text = data.tobytes()
    is_run_start[candidates] = [
        text[a:b] != text[c:d]
        for a, b, c, d in zip(*(bounds + offsets[rows[candidates]]))
    ]
    run_first = np.flatnonzero(is_run_start)
    run_last = np.append(run_first, len(rows))[1:] - 1
    return pa.record_batch(
        {
            "key": batch["key"].take(rows[run_first]),
            "hash": hashes[run_first],
            "position": positions[run_first].astype(np.int32),
            "back": back[run_first].astype(np.int32),
            "ahead": ahead[run_first].astype(np.int32),
            "periodic_bytes": np.where(
                run_last > run_first, ends[run_last] - first_window[run_first], 0
            ).astype(np.int32),
        }
    )


def _deduplicate_contexts(
    batches: Iterator[pa.RecordBatch], window_size: int
) -> Iterator[dict]:
    """Yield size-bounded dicts that map ``(suffix, left_context, is_skewed)`` to its positions."""
    contexts, num_suffixes = {}, 0
    for batch in split_batches_by_text_size(batches):
        keys, texts = map(
            python_values, (batch["key"], batch["text"].cast(pa.large_binary()))
        )
        for key, text, anchors in zip(keys, texts, iter_struct_lists(batch["anchors"])):
            for offset, back, ahead, is_skewed in anchors:
                context = (
                    text[offset : offset + ahead],
                    text[offset - back : offset],
                    is_skewed,
                )
                if context not in contexts:
                    contexts[context] = []
                    num_suffixes += back + ahead + 1 - window_size if is_skewed else 1
                contexts[context].append((key, offset))
                if num_suffixes >= _SUFFIXES_PER_SORT:
                    yield contexts
                    contexts, num_suffixes = {}, 0
    yield contexts


def _build_sorted_runs(
    contexts: dict, window_size: int, num_buckets: int
) -> pa.RecordBatch:
    """Build one sorted, front-coded run per bucket.

    A context with many positions is already known to be repeated. To avoid skew from frequent
    passages, its bucket gets a single entry with the count, and its positions go to an arbitrary
    bucket.
    """
    runs = defaultdict(list)

    def offload_positions(suffix: bytes, left_context: bytes, positions: list) -> list:
        runs[hash(positions[0]) % num_buckets].append(
            (suffix, left_context, len(positions), positions)
        )
        return []

    def add_entry(
        suffix: bytes, left_context: bytes, count: int, positions: list, prefix_len: int
    ) -> None:
        if len(positions) > _POSITIONS_PER_ENTRY:
            positions = offload_positions(suffix, left_context, positions)
        bucket = xxhash.xxh3_64_intdigest(suffix[:prefix_len]) % num_buckets
        runs[bucket].append((suffix, left_context, count, positions))

    window_counts = Counter()
    window_positions = defaultdict(list)
    for (suffix, left_context, is_skewed), positions in contexts.items():
        if not is_skewed:
            add_entry(
                suffix,
                left_context,
                len(positions),
                positions,
                _anchor_length(window_size),
            )
            continue
        unresolved = (
            positions
            if len(positions) == 1
            else offload_positions(suffix, left_context, positions)
        )
        for start in range(len(left_context) + len(suffix) - window_size + 1):
            window = (left_context + suffix)[start : start + window_size]
            window_counts[window] += len(positions)
            window_positions[window] += [
                (key, offset - len(left_context) + start) for key, offset in unresolved
            ]
    for window, count in window_counts.items():
        add_entry(window, b"", count, window_positions[window], window_size)

    encoded = pa.array(
        [_encode_run(sorted(entries)) for entries in runs.values()],
        pa.list_(_SUFFIX_TYPE),
    )
    return pa.record_batch(
        {"bucket": pa.array(runs.keys(), pa.int32()), "run": encoded}
    )


def _encode_run(entries: list[tuple]) -> list[tuple]:
    codes = front_code(suffix for suffix, *_ in entries)
    return [
        (
            *code,
            left_context,
            count,
            b"".join([struct.pack(_POSITION_FORMAT, *pos) for pos in positions]),
        )
        for code, (_, left_context, count, positions) in zip(codes, entries)
    ]


def _merge_bucket(runs: pa.ListArray, window_size: int) -> pa.Table:
    prefix_lengths, remainders, left_contexts, counts, packed_positions = (
        runs.values.flatten()
    )
    entries = list(
        zip(
            python_values(prefix_lengths),
            python_values(remainders),
            range(len(remainders)),
        )
    )
    merged = merge_runs(
        [entries[start:end] for start, end in pairwise(python_values(runs.offsets))]
    )
    lcps, lengths, order = np.array(
        [(lcp, len(suffix), i) for lcp, suffix, i in merged]
    ).T

    left_contexts = python_values(left_contexts.take(order))
    back, ahead = _compute_repeat_extents(
        lcps, lengths, left_contexts, counts.to_numpy()[order] > 1, window_size
    )
    data, offsets = get_binary_buffers(packed_positions.take(order))
    keys, positions = data.view("<i8").reshape(-1, 2).T
    back, ahead = np.repeat(
        [back, ahead], np.diff(offsets) // struct.calcsize(_POSITION_FORMAT), axis=1
    )
    spans = pa.table({"key": keys, "start": positions - back, "end": positions + ahead})
    return spans.filter(ahead > 0)


def _compute_repeat_extents(
    lcps: np.ndarray,
    lengths: np.ndarray,
    left_contexts: list[bytes],
    is_duplicate: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return how far each sorted suffix's repeated windows extend before and after its anchor.

    Both extents are zero if no window is repeated. Every window of a suffix contains its anchor,
    so the repeated windows form one contiguous interval.
    """
    reversed_contexts = [context[::-1] for context in left_contexts]
    order = sorted(range(len(reversed_contexts)), key=reversed_contexts.__getitem__)
    left_lcps = np.array(
        [lcp for lcp, _ in front_code(reversed_contexts[i] for i in order)]
    )
    rank = np.argsort(order)
    left_lengths = np.array([len(context) for context in left_contexts])

    back = left_lengths * is_duplicate
    ahead = lengths * is_duplicate
    for left in range(left_lengths.max() + 1):
        right = window_size - left
        candidates = np.flatnonzero((left_lengths >= left) & (lengths >= right))
        # Sorted strings share a prefix of length k if no LCP between them is less than k.
        right_groups = np.cumsum(lcps < right)[candidates]
        left_groups = np.cumsum(left_lcps < left)[rank[candidates]]
        group_ids = pd.Index(right_groups * (len(lcps) + 1) + left_groups)
        repeated = candidates[group_ids.duplicated(keep=False)]
        back[repeated] = np.maximum(back[repeated], left)
        ahead[repeated] = np.maximum(ahead[repeated], right)
    return back, ahead
