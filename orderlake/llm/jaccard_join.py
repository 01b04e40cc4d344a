"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets.
2. Shard the postings by shingle. For each document, a shard reports the length of its posting
   lists and their *leaders*, the smallest document key in each list.
3. Apply prefix filtering. With shingles ordered by increasing posting list length, two similar
   documents share a shingle within roughly the first quarter of each. A document is assigned to one
   candidate group per leader in that prefix, or to none if it has enough unique shingles.
4. Compare the full shingle sets within each group using DivideSkip, in tiles of bounded size.

Shingles are compared by 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_set, desc, inline, length

from orderlake.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    pack,
    positions_by_label,
    python_values,
    to_record_batch,
    run_starts,
    run_length_encode,
    assign_shards,
    split_batches_by_text_size,
    unpack_all,
)
from orderlake.llm.divide_skip import jaccard_links
from orderlake.llm.frames import (
    KeyedRows,
    join_few,
    spark_schema,
    stored_step,
    task_count,
)
from orderlake.llm.linking import group_exact_duplicates, assign_components, link_groups
from orderlake.llm.words import hash_shingles, hash_words, split_words
from orderlake.session import checkpoint_to_storage

_SUMMARY_SCHEMA = (
    "key long, n_shingles long, digest binary, leads array<long>, lengths array<long>"
)
_POSTINGS_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "frequent": pa.bool_(),
        "keys": pa.binary(),
        "counts": pa.binary(),
        "shingles": pa.binary(),
    }
)
_LIST_STATS_COLUMNS = ("key", "length", "leader", "shingles")
_LIST_STATS_SCHEMA = pa.schema(dict.fromkeys(_LIST_STATS_COLUMNS, pa.int64()))
_PACKED_LIST_STATS_SCHEMA = pa.schema(
    {"shard": pa.int32(), **dict.fromkeys(_LIST_STATS_COLUMNS, pa.binary())}
)

_POSTINGS_PER_SHARD = 3_000_000
_SHINGLES_PER_BLOCK = 400_000
_FREQUENT_IN_BATCH = 4
_MAX_FREQUENT = 2**18


def find_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Add ``n_shingles, n_links, component_id`` and ``kept`` to ``(doc_id, text)``.

    Words are compared after ASCII lowercasing. A text shorter than a shingle counts as one shingle;
    a null, empty or blank text has none and is never linked. Documents are linked when their
    similarity is at least ``threshold``, including duplicate rows. Each connected component is
    identified by its smallest id, and only that one row is marked ``kept``.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    corpus = KeyedRows(docs)
    threshold_fraction = Fraction(threshold).limit_denominator(10**6)
    labels = _label_texts(corpus.texts(), threshold_fraction, shingle_words)
    labels = labels.withColumn("kept", col("key") == col("component_id"))
    return corpus.attach(corpus.with_ids(labels, "component_id"))


@stored_step
def _label_texts(texts: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _summarise_batch(batch.sort_by("key"), width)
            for batch in split_batches_by_text_size(batches)
        )

    def compare(left: pa.Array, right: pa.Array) -> np.ndarray:
        sides = (
            [np.frombuffer(s, np.int64) for s in python_values(b)]
            for b in (left, right)
        )
        return jaccard_links(*sides, threshold)

    summaries = checkpoint_to_storage(texts.mapInArrow(summarise, _SUMMARY_SCHEMA))
    items = summaries.select("key", "n_shingles", "digest")
    digest_groups = group_exact_duplicates(items)
    deduped = items.join(
        digest_groups.select("key", col("count").alias("copies")), "key"
    )
    candidates = _prefix_groups(
        _count_shared_shingles(texts, summaries, width), deduped, threshold
    )
    members = _with_shingles(texts, candidates, width)
    links = link_groups(members, compare, length("payload") / 8 / _SHINGLES_PER_BLOCK)
    return assign_components(items, digest_groups, links)


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    shingles = hash_shingles(hashes, width).view(np.int64)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sets.append(np.sort(shingles[start : end - width + 1]))
        else:
            sets.append(hash_shingles(hashes[start:end], end - start).view(np.int64))
    shingles = np.concatenate(sets)
    sizes = [len(shingle_set) for shingle_set in sets]
    distinct_idx = run_starts(
        np.repeat(np.arange(len(sets), dtype=np.int32), sizes), shingles
    )
    return shingles[distinct_idx], distinct_idx.searchsorted(sizes_to_offsets(sizes))


def _summarise_batch(batch: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Compute the size and digest of each document's shingle set.

    Shingles that are frequent within the batch are reported on their leader's row, along with the
    lengths of their posting lists.
    """
    shingles, offsets = _shingle_sets(batch["text"], width)
    sets = (shingles[start:end] for start, end in pairwise(offsets.tolist()))
    digests = [
        hashlib.sha256(hashes).digest() if len(hashes) else None for hashes in sets
    ]

    distinct, counts = run_length_encode(np.sort(shingles))
    is_frequent = counts >= _FREQUENT_IN_BATCH
    codes = pd.Index(distinct[is_frequent]).get_indexer(shingles)
    frequent_idx = np.flatnonzero(codes >= 0)
    first_idx = frequent_idx[~pd.Index(codes[frequent_idx]).duplicated()]
    list_offsets = first_idx.searchsorted(offsets).astype(np.int32)
    return pa.record_batch(
        {
            "key": batch["key"],
            "n_shingles": np.diff(offsets),
            "digest": pa.array(digests, pa.binary()),
            "leads": pa.ListArray.from_arrays(list_offsets, shingles[first_idx]),
            "lengths": pa.ListArray.from_arrays(
                list_offsets, counts[is_frequent][codes[first_idx]]
            ),
        }
    )


def _count_shared_shingles(
    texts: DataFrame, summaries: DataFrame, width: int
) -> DataFrame:
    """Count each document's shared ``shingles`` by posting list length and leader.

    Length and leader only order the shingles and identify the groups, so they can be approximate as
    long as they are consistent across documents. Shards therefore receive only 32 bits of each
    shingle hash. To avoid skew from huge posting lists, statistics for a bounded number of the most
    frequent shingles are aggregated from the batch summaries and broadcast.
    """
    spark = texts.sparkSession
    batch_stats = summaries.select("key", inline(arrays_zip("leads", "lengths")))
    totals = batch_stats.groupBy(col("leads").alias("shingle")).agg(
        F.sum("lengths").alias("length"), F.min("key").alias("leader")
    )
    top_shingles = (
        totals.orderBy(desc("length"), "shingle").limit(_MAX_FREQUENT).toArrow()
    )
    frequent = spark.sparkContext.broadcast(
        top_shingles.to_pandas().set_index("shingle")
    )
    n_postings = summaries.agg(F.sum("n_shingles")).first()[0] or 0
    n_shards = task_count(spark, n_postings, _POSTINGS_PER_SHARD)

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            yield _build_postings(batch, width, frequent.value.index, n_shards)

    def compute_stats(rows: pa.Table) -> pa.Table:
        list_stats = _compute_list_stats(rows, frequent.value)
        columns = [list_stats[name].to_numpy() for name in _LIST_STATS_COLUMNS]
        key_shards = positions_by_label(assign_shards(columns[0], n_shards))
        packed = [
            (shard, *(pack(column[idx]) for column in columns))
            for shard, idx in key_shards
        ]
        return pa.table(to_record_batch(packed, _PACKED_LIST_STATS_SCHEMA))

    def merge_stats(packed: pa.Table) -> pa.Table:
        return _sum_shingle_counts(
            pa.table({n: unpack_all(packed[n], np.int64) for n in _LIST_STATS_COLUMNS})
        )

    postings = texts.mapInArrow(
        emit_postings, spark_schema(_POSTINGS_SCHEMA)
    ).repartition(n_shards, "shard")
    stats = postings.groupBy("shard").applyInArrow(
        compute_stats, spark_schema(_PACKED_LIST_STATS_SCHEMA)
    )
    return stats.groupBy("shard").applyInArrow(
        merge_stats, spark_schema(_LIST_STATS_SCHEMA)
    )


def _build_postings(
    batch: pa.RecordBatch, width: int, frequent: pd.Index, n_shards: int
) -> pa.RecordBatch:
    """Pack postings by shard. Frequent shingles are dictionary-encoded and sharded by document."""
    shingles, offsets = _shingle_sets(batch["text"], width)
    keys = np.repeat(batch["key"].to_numpy(), np.diff(offsets))
    labels = 2 * ((shingles >> 32) % n_shards)
    codes = frequent.get_indexer(shingles)
    frequent_idx = np.flatnonzero(codes >= 0)
    labels[frequent_idx] = 2 * assign_shards(keys[frequent_idx], n_shards) + 1
    shingles[frequent_idx] = codes[frequent_idx]
    shingles = shingles.astype(np.uint32)
    rows = [
        (
            label // 2,
            bool(label % 2),
            *map(pack, run_length_encode(keys[idx])),
            pack(shingles[idx]),
        )
        for label, idx in positions_by_label(labels)
    ]
    return to_record_batch(rows, _POSTINGS_SCHEMA)


def _unpack_postings(rows: pa.Table) -> list[np.ndarray]:
    keys, counts, shingles = (
        unpack_all(rows[name], dtype)
        for name, dtype in (
            ("keys", np.int64),
            ("counts", np.int64),
            ("shingles", np.uint32),
        )
    )
    return [np.repeat(keys, counts), shingles]


def _compute_list_stats(rows: pa.Table, frequent: pd.DataFrame) -> pa.Table:
    keys, codes = _unpack_postings(rows.filter(rows["frequent"]))
    frequent_stats = pa.table(
        {"key": keys, **{c: frequent[c].values[codes] for c in frequent}}
    )

    keys, shingles = _unpack_postings(rows.filter(pc.invert(rows["frequent"])))
    postings = np.sort(
        shingles.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    lengths = run_length_encode(postings >> 32)[1]
    keys = keys[postings[np.repeat(lengths > 1, lengths)].astype(np.uint32)]
    lengths = lengths[lengths > 1]
    leaders = np.minimum.reduceat(keys, sizes_to_offsets(lengths)[:-1])
    local_stats = {
        "length": np.repeat(lengths, lengths),
        "leader": np.repeat(leaders, lengths),
    }

    shared = pa.concat_tables([frequent_stats, pa.table({"key": keys, **local_stats})])
    return _sum_shingle_counts(
        shared.append_column("shingles", pa.repeat(1, len(shared)))
    )


def _sum_shingle_counts(list_stats: pa.Table) -> pa.Table:
    grouped = list_stats.group_by(["key", "length", "leader"], use_threads=False)
    return grouped.aggregate([("shingles", "sum")]).rename_columns(
        {"shingles_sum": "shingles"}
    )


@stored_step
def _prefix_groups(
    list_stats: DataFrame, deduped: DataFrame, threshold: Fraction
) -> DataFrame:
    """Collect the leaders in each document's prefix as its candidate groups.

    The prefix is all but the last ``required overlap - 1`` shingles.
    """
    window = Window.partitionBy("key").orderBy(desc("length"), desc("leader"))
    totals = list_stats.withColumn("from_here", F.sum("shingles").over(window)).join(
        deduped, "key"
    )
    p, q = threshold.as_integer_ratio()
    prefix = totals.where(col("from_here") * q >= col("n_shingles") * p)
    return prefix.groupBy("key", "copies").agg(collect_set("leader").alias("groups"))


@stored_step
def _with_shingles(texts: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    def add_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            sets = to_binary_array(*_shingle_sets(batch["text"], width))
            yield batch.drop_columns("text").append_column("payload", sets)

    schema = "key long, copies long, groups array<long>, payload binary"
    return join_few(texts, candidates).mapInArrow(add_shingles, schema)
