"""Find the earlier occurrences of every word n-gram in a corpus.

N-gram hashes are partitioned into shards. Each shard sorts its hashes and links every occurrence to
earlier ones, and the links are then repartitioned by document. There is roughly one hash and one
link per word, so both are shuffled as packed arrays.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderlake.llm.arrays import (
    lexicographic_argsort,
    mix64,
    sizes_to_offsets,
    pack,
    positions_by_label,
    python_values,
    to_record_batch,
    fast_mod,
    run_starts,
    run_length_encode,
    assign_shards,
    split_batches_by_text_size,
    unpack,
    unpack_all,
)
from orderlake.llm.frames import (
    estimate_input_bytes,
    spark_schema,
    stored_step,
    task_count,
)
from orderlake.llm.words import hash_words_ignore_case, hash_windows

_POSITION_FIELDS = {
    "shard": pa.int64(),
    "keys": pa.binary(),
    "counts": pa.binary(),
    "steps": pa.binary(),
}
_OCCURRENCES_SCHEMA = pa.schema(_POSITION_FIELDS | {"hashes": pa.binary()})
_LINKS_SCHEMA = pa.schema(
    _POSITION_FIELDS | {name: pa.binary() for name in ("sources", "ys", "marks")}
)

_INPUT_BYTES_PER_SHARD = 6 * 2**20

NEXT_WORD_BITS = 20

# Bit flags describing a link's later occurrence. An n-gram forks if its occurrences are followed by
# different words. An occurrence is crowded if there is another one that it is not linked to.
RECURS, SEEN_BEFORE, FORKS, CROWDED = np.uint8([1, 2, 4, 8])


class Links(NamedTuple):
    """Links from position ``x`` in document ``key`` to an earlier match at ``y`` in ``source``."""

    key: np.ndarray
    x: np.ndarray
    source: np.ndarray
    y: np.ndarray

    def take(self, rows: np.ndarray) -> "Links":
        return Links(*(column[rows] for column in self))

    def runs(self) -> tuple["Links", np.ndarray]:
        """Return the first link and the length of each run of links at consecutive positions."""
        order = lexicographic_argsort(self.key, self.source, self.x - self.y, self.x)
        links = Links(*(column.take(order) for column in self))
        indices = np.arange(len(links.x))
        starts = run_starts(
            links.key, links.source, links.x - indices, links.y - indices
        )
        return links.take(starts), np.diff(starts, append=len(indices))


def shard_count(texts: DataFrame) -> int:
    return task_count(
        texts.sparkSession, estimate_input_bytes(texts), _INPUT_BYTES_PER_SHARD
    )


def map_links(
    links: DataFrame, func: Callable[[Links], pa.RecordBatch], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each shard of links from :func:`link_runs`. Shards hold whole documents."""

    def process_shard(rows: pa.Table) -> pa.Table:
        source_positions = unpack_all(rows["sources"], np.int64), unpack_all(
            rows["ys"], np.int32
        )
        return pa.Table.from_batches(
            [func(Links(*unpack_positions(rows), *source_positions))]
        )

    return (
        links.drop("marks")
        .groupBy("shard")
        .applyInArrow(process_shard, spark_schema(schema))
    )


def make_end_sentinels(keys: np.ndarray) -> np.ndarray:
    """Return a unique end sentinel per document, so documents with the same ending still fork."""
    return mix64(keys.view(np.uint64))


def link_to_first_occurrence(
    key: np.ndarray, x: np.ndarray, first_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Link each subsequent occurrence to the first occurrence."""
    later_idx = np.flatnonzero(first_idx != np.arange(len(first_idx)))
    return later_idx, first_idx[later_idx]


@stored_step
def link_runs(
    texts: DataFrame,
    ngram_size: int,
    select_pairs: Callable[
        [np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]
    ],
    next_word_bits: int = 0,
) -> DataFrame:
    """Link the occurrences of each repeated n-gram of ``ngram_size`` words.

    ``select_pairs`` receives the ``key`` and ``x`` of the occurrences, grouped by n-gram and in
    corpus order, plus the index of each one's first occurrence. It returns the indices of the later
    and earlier occurrence of each link.

    The low ``next_word_bits`` bits of each hash come from the following word, to detect forks.
    """
    num_shards = shard_count(texts)
    next_word_mask = np.uint64(2**next_word_bits - 1)

    def shard_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            words, offsets = hash_words_ignore_case(batch["text"])
            keys = batch["key"].to_numpy()
            sizes = np.diff(offsets)
            hashes = hash_windows(words, ngram_size)
            counts = np.maximum(sizes - ngram_size + 1, 0)
            # N-grams that cross a document boundary get an out-of-range shard ID and are dropped.
            shard_ids = np.empty(len(words), np.min_scalar_type(num_shards))
            shard_ids[: len(hashes)] = fast_mod(hashes, num_shards)
            shard_ids[_ranges(offsets[:-1] + counts, sizes - counts)] = num_shards
            if next_word_bits:
                next_words = np.pad(words[ngram_size:], (0, 1))[: len(hashes)]
                next_words[offsets[1:][counts > 0] - ngram_size] = make_end_sentinels(
                    keys[counts > 0]
                )
                next_words &= next_word_mask
                hashes &= ~next_word_mask
                hashes |= next_words
            doc_idx = np.repeat(np.arange(len(batch), dtype=np.int32), sizes)
            rows = []
            for shard, idx in positions_by_label(shard_ids):
                if shard < num_shards:
                    shard_doc_idx = doc_idx.take(idx)
                    positions = _pack_positions(
                        keys.take(shard_doc_idx), idx - offsets.take(shard_doc_idx)
                    )
                    rows.append((shard, *positions, hashes.take(idx).tobytes()))
            yield to_record_batch(rows, _OCCURRENCES_SCHEMA)

    def link_occurrences(occurrences: pa.Table) -> pa.Table:
        key, x = unpack_positions(occurrences)
        hashes = np.frombuffer(
            b"".join(python_values(occurrences["hashes"])), np.uint64
        )
        order, starts = _find_repeated_hashes(hashes & ~next_word_mask, key)
        key = key.take(order)
        x = x.take(order)
        hashes = hashes.take(order)
        first_idx = np.repeat(starts, np.diff(starts, append=len(key)))
        has_fork = np.zeros(len(x), bool)
        has_fork[first_idx[hashes != hashes[first_idx]]] = True
        later_idx, earlier_idx = select_pairs(key, x, first_idx)
        endpoints = np.concat(
            [side[later_idx != earlier_idx] for side in (later_idx, earlier_idx)]
        )
        is_crowded = (
            np.bincount(endpoints, minlength=len(x)) + 1
            < np.bincount(first_idx)[first_idx]
        )
        flags = RECURS | SEEN_BEFORE * (first_idx != np.arange(len(x)))
        flags |= FORKS * has_fork[first_idx] | CROWDED * is_crowded
        target_shards = (
            assign_shards(key, num_shards)
            .astype(np.min_scalar_type(num_shards))
            .take(later_idx)
        )
        output_order = lexicographic_argsort(target_shards, order.take(later_idx))
        rows = []
        for shard, idx in enumerate(
            np.split(output_order, np.bincount(target_shards).cumsum())
        ):
            if len(idx):
                query_idx = later_idx.take(idx)
                source_idx = earlier_idx.take(idx)
                packed = map(
                    pack,
                    (key.take(source_idx), x.take(source_idx), flags.take(query_idx)),
                )
                rows.append(
                    (
                        shard,
                        *_pack_positions(key.take(query_idx), x.take(query_idx)),
                        *packed,
                    )
                )
        return pa.Table.from_batches([to_record_batch(rows, _LINKS_SCHEMA)])

    sharded = texts.mapInArrow(shard_ngrams, spark_schema(_OCCURRENCES_SCHEMA))
    return sharded.groupBy("shard").applyInArrow(
        link_occurrences, spark_schema(_LINKS_SCHEMA)
    )


def _find_repeated_hashes(
    hashes: np.ndarray, key: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of repeated hashes, grouped by hash, and the start offset of each group.

    Each group is in corpus order. A document's input occurrences must be contiguous and sorted.
    """
    keys, counts = run_length_encode(key)
    key_order = lexicographic_argsort(keys)
    corpus_order = _ranges(sizes_to_offsets(counts)[key_order], counts[key_order])
    # Plain integers sort fastest, so first replace each hash's low bits with its corpus position.
    position_mask = np.uint64(2 ** len(key).bit_length() - 1)
    sort_keys = hashes.take(corpus_order)
    sort_keys &= ~position_mask
    sort_keys |= np.arange(len(key), dtype=np.uint64)
    sort_keys.sort()
    sort_keys = sort_keys[
        _adjacent_to_gaps((sort_keys[1:] ^ sort_keys[:-1]) <= position_mask)
    ]
    order = corpus_order.take((sort_keys & position_mask).view(np.int64))
    full_hashes = hashes.take(order)
    hash_order = np.argsort(full_hashes, kind="stable")
    full_hashes = full_hashes.take(hash_order)
    is_repeated = _adjacent_to_gaps(full_hashes[1:] == full_hashes[:-1])[
        : len(full_hashes)
    ]
    return order.take(hash_order[is_repeated]), run_starts(full_hashes[is_repeated])


def _adjacent_to_gaps(gap_mask: np.ndarray) -> np.ndarray:
    """Convert a mask of gaps between adjacent elements into a mask of the elements on either side."""
    return np.pad(gap_mask, (1, 0)) | np.pad(gap_mask, (0, 1))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    indices = np.repeat(starts - sizes_to_offsets(sizes)[:-1], sizes)
    indices += np.arange(len(indices))
    return indices


def _pack_positions(key: np.ndarray, x: np.ndarray) -> tuple[bytes, ...]:
    return *map(pack, run_length_encode(key)), pack(
        np.diff(x, prepend=0).astype(np.int32)
    )


def unpack_positions(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    key = np.repeat(
        unpack_all(rows["keys"], np.int64), unpack_all(rows["counts"], np.int64)
    )
    x = [
        unpack(deltas, np.int32).cumsum(dtype=np.int32)
        for deltas in rows["steps"].to_pylist()
    ]
    return key, np.concatenate(x)
