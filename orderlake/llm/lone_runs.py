"""Search all earlier texts for passages whose seeds all lie in a single run of matching words.

Outside that run, edits are so dense that the copy and its source share no other seed, so the run
must be long. The forks that end such runs are grouped by their trailing words. A passage has a
bounded number of edits, so within a group a fork only needs to be compared with the forks that
contain one of its rarest words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from orderlake.llm.arrays import (
    mix64,
    pack,
    positions_by_label,
    to_record_batch,
    split_batches_by_text_size,
    unpack_all,
)
from orderlake.llm.chaining import LOOKAHEAD, align_chain, may_extend_past_edits
from orderlake.llm.forks import (
    MIN_WORD_CODE,
    NEXT_WORD_MASK,
    RUN_END_DTYPE,
    ForkSearch,
    iter_candidate_pairs,
    coalesce_blocks,
)
from orderlake.llm.frames import join_few, spark_schema, stored
from orderlake.llm.occurrences import make_end_sentinels, shard_count
from orderlake.llm.words import hash_words_ignore_case

_RUN_ENDS_SCHEMA = pa.schema(
    {"shard": pa.int64()} | {name: pa.binary() for name in ("keys", "ends", "words")}
)

_QUERY_BATCH_SIZE = 2**10


def shard_run_ends(
    texts: DataFrame, run_ends: DataFrame, search: "LoneRunSearch"
) -> DataFrame:
    """Build the sharded input of :meth:`LoneRunSearch.matches` from the fork join's run ends."""
    num_shards = shard_count(texts)

    def shard_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            yield to_record_batch(
                list(search.surroundings_of(batch, num_shards)), _RUN_ENDS_SCHEMA
            )

    run_ends = stored(run_ends.groupBy("key").agg(collect_list("ends").alias("ends")))
    return join_few(texts, run_ends).mapInArrow(
        shard_batches, spark_schema(_RUN_ENDS_SCHEMA)
    )


@dataclass(frozen=True)
class LoneRunSearch(ForkSearch):
    """Fork search for passages seeded by a single run of matching words.

    These forks are rare, so their words are shuffled as 32-bit hashes, which can be aligned.
    """

    @property
    def _end(self) -> int:
        return self.reach + self.seed_words

    def surroundings_of(
        self, batch: pa.RecordBatch, num_shards: int
    ) -> Iterator[tuple]:
        hashes, offsets = hash_words_ignore_case(batch["text"])
        words = np.maximum(hashes.astype(np.uint32), MIN_WORD_CODE)
        contexts = sliding_window_view(
            np.insert(words, offsets.repeat(self.reach), 0), self._width
        )
        packed = [b"".join(parts) for parts in batch["ends"].to_pylist()]
        run_ends = np.frombuffer(b"".join(packed), RUN_END_DTYPE)
        row = np.repeat(
            np.arange(len(batch)),
            [len(buf) // RUN_END_DTYPE.itemsize for buf in packed],
        )
        key = batch["key"].to_numpy()[row]
        starts = offsets[row] + self.reach * row + run_ends["x"]
        for shard, idx in positions_by_label(run_ends["run"] % num_shards):
            yield shard, pack(key[idx]), run_ends[idx].tobytes(), pack(
                contexts[starts[idx]].ravel()
            )

    def matches(self, rows: pa.Table) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``key, x, source, y`` for forks whose passage covers a previously uncovered seed.

        Each fork tries its sources in corpus order, which avoids emitting all pairs for a frequent
        line.
        """
        key = unpack_all(rows["keys"], np.int64)
        run_ends = np.frombuffer(b"".join(rows["ends"].to_pylist()), RUN_END_DTYPE)
        order = np.lexsort((run_ends["x"], key))
        key, (x, run_hashes, min_lengths) = key[order], (
            run_ends[name][order] for name in RUN_END_DTYPE.names
        )
        words = unpack_all(rows["words"], np.uint32).reshape(len(x), -1)[order]
        next_words = (
            np.where(words[:, self._end], words[:, self._end], make_end_sentinels(key))
            & NEXT_WORD_MASK
        )
        fork_chain = [(self.reach, self.reach)]
        source_words = np.maximum(words, 1)
        candidates = coalesce_blocks(
            self._candidates(
                run_hashes, next_words, words, min_lengths < self.min_words
            )
        )
        separated = (self._apart(*pairs, key, x) for pairs in candidates)
        for pairs in coalesce_blocks(
            self._leaving(*block, words, source_words, min_lengths)
            for block in separated
        ):
            may_align = self._may_align(
                words[pairs[0]].T.copy(), source_words[pairs[1]].T.copy()
            )
            for query_idx, source_idx, run_length in pairs.T[may_align].tolist():
                if run_length < min_lengths[query_idx]:
                    continue
                query = words[query_idx]
                source = source_words[source_idx]
                for alignment in align_chain(
                    query, source, fork_chain, self.min_identity, self.min_words
                ):
                    if alignment.end - alignment.start >= self.min_words:
                        min_lengths[query_idx] = self._end - alignment.start + 1
                        yield key[query_idx], x[query_idx], key[source_idx], x[
                            source_idx
                        ]

    def _candidates(
        self,
        run_hashes: np.ndarray,
        next_words: np.ndarray,
        words: np.ndarray,
        is_query: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pair each query fork, in order, with earlier forks that diverge and share a probe word."""
        context = words[
            :, self._end - self.min_words : self._end + self.min_words - self.lone_run
        ]
        index_rows, index_words = _distinct_words(context)
        index_keys = (
            mix64(run_hashes[index_rows] ^ index_words) & ~NEXT_WORD_MASK
            | next_words[index_rows]
        )
        order = np.argsort(index_keys)
        index_keys, index_rows = index_keys[order], index_rows[order]

        def lookup_ranges(
            query_idx: np.ndarray, word: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            # Skip entries with the same next word, which sort between the lower and higher ones.
            prefix = mix64(run_hashes[query_idx] ^ word) & ~NEXT_WORD_MASK
            starts = index_keys.searchsorted(prefix), index_keys.searchsorted(
                prefix | next_words[query_idx], "right"
            )
            num_below = (
                index_keys.searchsorted(prefix | next_words[query_idx]) - starts[0]
            )
            num_above = (
                index_keys.searchsorted(prefix | NEXT_WORD_MASK, "right") - starts[1]
            )
            return np.stack(starts, axis=-1), np.stack([num_below, num_above], axis=-1)

        queries = np.flatnonzero(is_query)
        for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
            batch = queries[batch_start : batch_start + _QUERY_BATCH_SIZE]
            # Probing with the run's last word returns the whole group; use it when that is cheaper.
            group_sizes = lookup_ranges(batch, words[batch, self._end - 1])[1].sum(
                axis=-1
            )
            hot_rows = np.flatnonzero(group_sizes > context.shape[1])
            frequencies = lookup_ranges(
                batch[hot_rows, None], context[batch[hot_rows]]
            )[1].sum(axis=-1)
            row, rare_words = _distinct_words(
                context[batch[hot_rows]] * self._rarest(frequencies)
            )
            row, query_idx = hot_rows[row], batch[hot_rows[row]]
            use_rare = (
                np.bincount(row, lookup_ranges(query_idx, rare_words)[1].sum(axis=-1))[
                    row
                ]
                < group_sizes[row]
            )
            fallback = np.setdiff1d(batch, query_idx[use_rare])
            for forks, probes in (query_idx[use_rare], rare_words[use_rare]), (
                fallback,
                words[fallback, self._end - 1],
            ):
                starts, sizes = map(np.ravel, lookup_ranges(forks, probes))
                yield from iter_candidate_pairs(
                    forks.repeat(2), starts, sizes, index_rows
                )

    def _rarest(self, frequencies: np.ndarray) -> np.ndarray:
        """Return a mask of each row's rarest words, selecting more per window than the edit limit."""
        max_edits = int(
            (self.min_words + 2 * (self.seed_words - 1)) * (1 - self.min_identity)
        )
        windows = np.sort(
            sliding_window_view(frequencies.astype(np.int32), self.min_words, axis=1)
        )
        return frequencies <= windows[:, :, min(max_edits, self.min_words - 1)].max(
            axis=1, keepdims=True
        )

    def _leaving(
        self,
        query_idx: np.ndarray,
        source_idx: np.ndarray,
        words: np.ndarray,
        source_words: np.ndarray,
        min_lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the pairs whose alignment may extend past their run, along with the run length."""
        query_idx, source_idx = np.stack([query_idx, source_idx])[
            :, min_lengths[query_idx] < self.min_words
        ]
        tail = slice(self._end - self.min_words, self._end)
        run_length = (words[query_idx, tail] == source_words[source_idx, tail])[
            :, ::-1
        ].argmin(axis=1)
        query_idx, source_idx, run_length = pairs = np.stack(
            [query_idx, source_idx, run_length]
        )[:, run_length >= min_lengths[query_idx]]
        may_extend = np.zeros(len(query_idx), bool)
        forward_starts = np.full(len(query_idx), self._end)
        backward_starts = self._width - self._end + run_length
        for step, starts in (1, forward_starts), (-1, backward_starts):
            query_windows, source_windows = (
                sliding_window_view(side[:, ::step], LOOKAHEAD, axis=1)
                for side in (words, source_words)
            )
            # Frequent lines tend to start or end a text, and no alignment extends past its boundary.
            next_words = np.minimum(
                query_windows[query_idx, starts, 0],
                source_windows[source_idx, starts, 0],
            )
            idx = np.flatnonzero((next_words >= MIN_WORD_CODE) & ~may_extend)
            query_windows = query_windows[query_idx[idx], starts[idx]]
            source_windows = source_windows[source_idx[idx], starts[idx]]
            may_extend[idx] = may_extend_past_edits(query_windows, source_windows)
        return pairs[:, may_extend]


def _distinct_words(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nonzero words of each row as parallel arrays of row indices and words."""
    words = np.sort(words, axis=1)
    is_new = words > 0
    is_new[:, 1:] &= words[:, 1:] != words[:, :-1]
    return np.repeat(np.arange(len(words)), is_new.sum(axis=1)), words[is_new]
