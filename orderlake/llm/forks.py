"""Find near-duplicate passages by searching all earlier occurrences of their seeds.

A *fork* is an occurrence of a seed that is not always followed by the same word. Around an edit, a
copy and its source share a seed, diverge, and soon share another. Forks are therefore joined on
both seeds, which excludes chance matches and the many documents sharing a single line without
enumerating them. Each fork is shuffled with a one-byte fingerprint per context word, enough to
prune most remaining pairs. No filter depends on seed frequency, and matches per fork are unlimited.

Copies that share no second seed are handled by :mod:`orderlake.llm.lone_runs`.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from orderlake.llm.arrays import (
    bounded_slices,
    combine_hashes,
    get_binary_buffers,
    lexicographic_argsort,
    mix64,
    sizes_to_offsets,
    pack,
    positions_by_label,
    python_values,
    to_record_batch,
    run_starts,
    run_length_encode,
    slide,
    iter_struct_lists,
    split_batches_by_text_size,
    iter_releasing_memory,
    unpack,
    unpack_all,
)
from orderlake.llm.frames import join_few, spark_schema, stored, stored_step
from orderlake.llm.occurrences import (
    CROWDED,
    FORKS,
    NEXT_WORD_BITS,
    SEEN_BEFORE,
    Links,
    make_end_sentinels,
    shard_count,
    unpack_positions,
)
from orderlake.llm.words import hash_words_ignore_case, hash_windows

_MARKS_SCHEMA = pa.schema(
    {"key": pa.int64(), "marks": pa.binary(), "may_repeat": pa.bool_()}
)
_FORKS_SCHEMA = pa.schema(
    {"shard": pa.int64()}
    | {
        name: pa.binary()
        for name in ("keys", "xs", "seeds", "nexts", "words", "ahead", "wanted")
    }
)
_MATCHES_SCHEMA = pa.schema(
    {name: pa.int64() for name in (*Links._fields, "equal_words")}
    | {"ends": pa.binary()}
)

# A fork's position, a hash of its trailing words, and the minimum match length to cover a new seed.
RUN_END_DTYPE = np.dtype([("x", "<i4"), ("run", "<u8"), ("least", "<i4")])

# Codes 0 and 1 are reserved for padding the later and earlier text, so padding never matches.
MIN_WORD_CODE = 2
NEXT_WORD_MASK = np.uint64(2**NEXT_WORD_BITS - 1)

_BINS = 32
_FORKS_AT_ONCE = 2**13
_PAIR_BATCH_SIZE = 2**13
_LAYOUT_TEXT_BYTES = 2**18

# Fork records are large, so they are shuffled in passes (waves) that each free their scratch space.
_NUM_PASSES = 3

# A layout holds concatenated texts, at one byte or bit per word, and each wave's forks and offsets.
_LAYOUT_COLUMNS = "words", "recurring", "wanted"
_LAYOUTS_SCHEMA = pa.schema(
    {
        name: pa.binary()
        for name in (*_LAYOUT_COLUMNS, *(f"wave{n}" for n in range(_NUM_PASSES)))
    }
)
_FORK_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("x", "<i4"),
        ("at", "<i4"),
        ("seed", "<u8"),
        ("next", "<u4"),
        ("asks", "?"),
    ]
)


@stored_step
def seed_marks(links: DataFrame, search: "ForkSearch") -> DataFrame:
    """Flag the seeds in each document that recur, were seen before, or are candidate forks.

    ``marks`` is null if there are no candidate forks. ``may_repeat`` is true if every seed of some
    minimum-length passage recurs, as is the case at both ends of an exact repeat.
    """

    def mark_shard(rows: pa.Table) -> pa.Table:
        documents = search.marks_of(
            *unpack_positions(rows), unpack_all(rows["marks"], np.uint8)
        )
        return pa.Table.from_batches([to_record_batch(documents, _MARKS_SCHEMA)])

    return (
        links.drop("sources", "ys")
        .groupBy("shard")
        .applyInArrow(mark_shard, spark_schema(_MARKS_SCHEMA))
    )


def find_fork_matches(
    texts: DataFrame, marks: DataFrame, known_passages: DataFrame, search: "ForkSearch"
) -> DataFrame:
    """Return fork pairs that may add to ``known_passages``, given marks from :func:`seed_marks`.

    Additional rows contain only ``key`` and ``ends``: that document's forks that follow long shared
    runs, packed as ``RUN_END_DTYPE``.
    """
    is_exact = expr("equal_words = greatest(end - start, source_end - source_start)")
    longest_spans = known_passages.groupBy("key", "start", is_exact.alias("exact")).agg(
        F.max("end").alias("end")
    )
    spans = longest_spans.groupBy("key").agg(
        expr("collect_list(struct(start, end, exact)) AS spans")
    )
    num_shards = shard_count(texts)
    layouts = _layouts(texts, marks.join(spans, "key", "left"), search, num_shards)
    return reduce(
        DataFrame.union,
        (_joined(layouts, search, num_shards, wave) for wave in range(_NUM_PASSES)),
    )


def fork_anchors(matches: pa.Table) -> Links:
    """Deduplicate matches into alignment anchors, grouped by document pair.

    A fork matches at every position in a run of one repeated word. Such a run only needs aligning
    once, so keep the position with the most matching context words.
    """
    links = Links(*(matches[name].to_numpy() for name in Links._fields))
    equal_words = matches["equal_words"].to_numpy()
    for axes in ("x", "y"), ("y", "x"):
        positions, *group_keys = (
            getattr(links, name) for name in (*axes, "source", "key")
        )
        order = np.lexsort((positions, *group_keys))
        order = order[run_starts(*links.take(order))]
        row_idx = np.arange(len(order))
        starts = run_starts(
            positions[order] - row_idx, *(column[order] for column in group_keys)
        )
        best_idx = order[
            np.lexsort((-equal_words[order], starts.searchsorted(row_idx, "right")))[
                starts
            ]
        ]
        links, equal_words = links.take(best_idx), equal_words[best_idx]
    return links


@stored_step
def _layouts(
    texts: DataFrame, marks: DataFrame, search: "ForkSearch", num_shards: int
) -> DataFrame:
    """Precompute the layouts for all waves, so the texts are shuffled and hashed only once."""

    def build_layout_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            chunks = bounded_slices(batch["text"], _LAYOUT_TEXT_BYTES)
            yield to_record_batch(
                [search.layout_of(batch[chunk], num_shards) for chunk in chunks],
                _LAYOUTS_SCHEMA,
            )

    return join_few(texts, stored(marks)).mapInArrow(
        build_layout_batches, spark_schema(_LAYOUTS_SCHEMA)
    )


@stored_step
def _joined(
    layouts: DataFrame, search: "ForkSearch", num_shards: int, wave: int
) -> DataFrame:
    def partition_forks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            yield to_record_batch(
                list(search.forks_of(batch, num_shards)), _FORKS_SCHEMA
            )

    def match_shard(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            filter(len, search.join_shard(rows)), _MATCHES_SCHEMA
        )

    wave_layouts = layouts.select(*_LAYOUT_COLUMNS, col(f"wave{wave}").alias("forks"))
    forks = wave_layouts.mapInArrow(partition_forks, spark_schema(_FORKS_SCHEMA))
    return forks.groupBy("shard").applyInArrow(
        match_shard, spark_schema(_MATCHES_SCHEMA)
    )


@dataclass(frozen=True)
class ForkSearch:
    """Searches within ``reach`` words of a fork for passages containing a seed not yet covered.

    A seed is *wanted* if it occurred earlier and known passages do not cover it. A *query* fork
    (the ``asks`` field) has a seed that occurred earlier and a wanted seed in its context window.
    """

    min_words: int
    min_identity: float
    seed_words: int
    reach: int

    @property
    def _width(self) -> int:
        return 2 * self.reach + self.seed_words

    @property
    def lone_run(self) -> int:
        """Minimum length of a passage's longest matching run when no other run contains a seed."""
        fraction = 1 - self.seed_words * (1 - self.min_identity)
        return max(math.ceil(self.min_words * fraction - 1e-6), self.seed_words)

    def marks_of(
        self, key: np.ndarray, x: np.ndarray, flags: np.ndarray
    ) -> list[tuple]:
        """Build the :func:`seed_marks` rows for documents that may contain a passage."""
        run_keys, run_lengths = run_length_encode(key)
        doc_keys, _ = run_length_encode(np.sort(run_keys))
        doc_idx = doc_keys.searchsorted(run_keys).repeat(run_lengths)
        sizes = np.zeros(len(doc_keys), x.dtype)
        np.maximum.at(sizes, doc_idx, x + self.min_words)
        doc_starts = sizes_to_offsets(sizes + self.reach) + self.reach
        marks = np.zeros(doc_starts[-1] + self._width, np.uint8)
        marks[doc_starts[doc_idx] + x] = flags
        is_word = np.zeros(len(marks), bool)
        doc_slices = [
            slice(doc_start, doc_start + size)
            for doc_start, size in zip(doc_starts, sizes)
        ]
        for doc_slice in doc_slices:
            is_word[doc_slice] = True
        positions = np.flatnonzero((marks & FORKS) > 0)
        is_candidate = self._may_lie_in_passage(
            (marks & CROWDED) > 0, is_word, positions
        )
        marks[positions[~is_candidate]] &= ~FORKS
        has_forks = np.diff(positions[is_candidate].searchsorted(doc_starts)) > 0
        all_recur = slide(
            marks > 0, self.min_words - self.seed_words + 1, np.logical_and
        )
        may_repeat = np.logical_or.reduceat(all_recur, doc_starts[:-1])
        return [
            (
                doc_keys[i],
                pack(marks[doc_slices[i]]) if has_forks[i] else None,
                bool(may_repeat[i]),
            )
            for i in np.flatnonzero(has_forks | may_repeat)
        ]

    def layout_of(self, batch: pa.RecordBatch, num_shards: int) -> tuple[bytes, ...]:
        """Concatenate the texts with padding between them, and list the forks for each wave."""
        hashes, offsets = hash_words_ignore_case(batch["text"])
        doc_starts = offsets + self.reach * np.arange(1, len(offsets) + 1)
        word_positions = np.arange(len(hashes)) + np.repeat(
            (doc_starts - offsets)[:-1], np.diff(offsets)
        )
        size = math.ceil((doc_starts[-1] + self._width) / 8) * 8
        words = np.zeros(size, np.uint64)
        marks = np.zeros(size, np.uint8)
        is_word, is_covered, in_exact_repeat = np.zeros((3, size), bool)
        words[word_positions], is_word[word_positions] = hashes, True
        rows = zip(
            doc_starts.tolist(),
            python_values(batch["marks"]),
            iter_struct_lists(batch["spans"]),
        )
        for doc_start, packed_marks, spans in rows:
            doc_marks = unpack(packed_marks, np.uint8)
            marks[doc_start : doc_start + len(doc_marks)] = doc_marks
            for start, end, is_exact in spans:
                is_covered[doc_start + start : doc_start + end] = True
                if is_exact and end - start >= self._width:
                    in_exact_repeat[
                        doc_start + start : doc_start + end - self._width + 1
                    ] = True

        seen_before = (marks & SEEN_BEFORE) > 0
        wanted = seen_before & ~np.resize(
            slide(is_covered, self.seed_words, np.logical_and), size
        )
        positions = np.flatnonzero((marks & FORKS) > 0)
        seed_hashes = hash_windows(words, self.seed_words)
        is_query = (
            seen_before[positions]
            & slide(wanted, self._width, np.logical_or)[positions - self.reach]
        )
        # A non-query fork whose whole context is an exact repeat is redundant with the earlier one.
        is_needed = is_query | ~in_exact_repeat[positions - self.reach]
        positions = positions[is_needed]
        is_query = is_query[is_needed]

        doc_idx = doc_starts.searchsorted(positions, "right") - 1
        key = batch["key"].to_numpy()[doc_idx]
        x = (positions - doc_starts[doc_idx]).astype(np.int32)
        seeds = seed_hashes[positions]
        seed_ends = positions + self.seed_words
        next_words = (
            np.where(is_word[seed_ends], words[seed_ends], make_end_sentinels(key))
            & NEXT_WORD_MASK
        )
        forks = np.asarray(
            np.rec.fromarrays(
                [key, x, positions, seeds, next_words, is_query], _FORK_DTYPE
            )
        )
        recurring = np.pad(
            _to_byte_fingerprints(seed_hashes), (0, self.seed_words - 1)
        ) * (marks > 0)
        wave_ids = seeds // num_shards % _NUM_PASSES
        forks_by_wave = (
            forks.compress(wave_ids == wave) for wave in range(_NUM_PASSES)
        )
        columns = (
            _to_byte_fingerprints(words) * is_word,
            recurring,
            np.packbits(wanted),
            *forks_by_wave,
        )
        return tuple(column.tobytes() for column in columns)

    def forks_of(self, layouts: pa.RecordBatch, num_shards: int) -> Iterator[tuple]:
        """Extract one wave's forks and their context windows, yielding a packed row per shard."""
        (words, layout_offsets), (recurring, _), (wanted, _), (forks, fork_offsets) = (
            get_binary_buffers(layouts[name]) for name in (*_LAYOUT_COLUMNS, "forks")
        )
        forks = forks.view(_FORK_DTYPE)
        positions = forks["at"] + np.repeat(
            layout_offsets[:-1], np.diff(fork_offsets) // _FORK_DTYPE.itemsize
        )
        ahead = sliding_window_view(recurring, self.min_words - self.seed_words + 1)
        contexts = sliding_window_view(words, self._width)
        wanted = sliding_window_view(np.unpackbits(wanted), self._width)
        for shard, fork_idx in positions_by_label(forks["seed"] % num_shards):
            shard_forks = forks.take(fork_idx)
            starts = positions[fork_idx] - self.reach
            wanted_bits = (
                np.packbits(wanted[starts], axis=1) * shard_forks["asks"][:, None]
            )
            scalar_columns = (
                shard_forks["key"],
                shard_forks["x"],
                shard_forks["seed"],
                shard_forks["next"],
            )
            window_columns = (
                contexts[starts],
                ahead[positions[fork_idx] + self.seed_words],
                wanted_bits,
            )
            yield shard, *(
                pack(column.ravel()) for column in (*scalar_columns, *window_columns)
            )

    def _may_lie_in_passage(
        self, is_crowded: np.ndarray, is_word: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the positions that could lie in a passage missed by the links.

        Two non-overlapping seeds linked to its source would have detected the passage. So all but
        one of its non-overlapping seeds not flagged ``CROWDED`` must contain an edit, and those
        edits must fit within the passage's edit budget.
        """
        indices = np.arange(len(is_crowded))
        edits = _enforce_min_gap(is_word & ~is_crowded, self.seed_words)
        required_edits = np.cumsum(edits, dtype=np.int32)
        edit_budget = (
            indices * (1 - self.min_identity)
            - self._width * sizes_to_offsets(~is_word)[:-1]
        )
        # A span's remaining edit budget is its end slack minus its start slack.
        start_slack = edit_budget - np.pad(required_edits, (1, 0))[:-1]
        end_slack = (
            edit_budget
            - np.pad(required_edits, (self.seed_words, 0))[: -self.seed_words]
            + 1
            + 1e-6
        )
        num_lengths = self._width - self.min_words + 1
        padding = np.full(self._width, np.inf)
        may_start = (
            slide(
                np.append(end_slack[self.min_words :], -padding),
                num_lengths,
                np.maximum,
            )
            >= start_slack
        )
        may_end = (
            slide(
                np.append(padding, start_slack[: -self.min_words]),
                num_lengths,
                np.minimum,
            )
            <= end_slack
        )
        start_in_reach, end_in_reach = (
            slide(mask, self.reach + 1, np.logical_or) for mask in (may_start, may_end)
        )
        return (
            start_in_reach[positions - self.reach]
            & end_in_reach[positions + self.seed_words]
        )

    def join_shard(self, rows: pa.Table) -> Iterator[pa.RecordBatch]:
        key, x = unpack_all(rows["keys"], np.int64), unpack_all(rows["xs"], np.int32)
        order = lexicographic_argsort(key, x)
        key, x = key[order], x[order]
        seeds = unpack_all(rows["seeds"], np.uint64)[order]
        next_words = unpack_all(rows["nexts"], np.uint32)[order]
        words, ahead, wanted = (
            unpack_all(rows[name], np.uint8).reshape(len(x), -1).take(order, axis=0)
            for name in ("words", "ahead", "wanted")
        )
        yield to_record_batch(
            list(self._run_ends(key, x, seeds, next_words, words, wanted)),
            _MATCHES_SCHEMA,
        )
        histograms = np.zeros((len(x), _BINS), np.min_scalar_type(self._width))
        is_cached = np.zeros(len(x), bool)

        def filter_by_histogram(
            query: np.ndarray, other: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            uncached = np.unique(
                np.concat([query[~is_cached[query]], other[~is_cached[other]]])
            )
            histograms[uncached], is_cached[uncached] = (
                _word_histograms(words[uncached]),
                True,
            )
            intersection = np.minimum(
                histograms.take(query, axis=0), histograms.take(other, axis=0)
            )
            meets_threshold = np.einsum("ij->i", intersection) >= int(
                self.min_words * self.min_identity
            )
            return query[meets_threshold], other[meets_threshold]

        candidates = self._rejoining(
            seeds, next_words, words, ahead, wanted.any(axis=1)
        )
        for query, other in coalesce_blocks(
            filter_by_histogram(*self._apart(*pairs, key, x)) for pairs in candidates
        ):
            query_words = words[query].T.copy()
            source_words = np.maximum(words[other], 1).T.copy()
            match_idx = np.flatnonzero(self._may_align(query_words, source_words))
            query_words = query_words.take(match_idx, axis=1)
            source_words = source_words.take(match_idx, axis=1)
            match_idx = match_idx[
                self._share_a_seed(query_words, source_words, wanted[query[match_idx]])
            ]
            query, other = query[match_idx], other[match_idx]
            equal_words = (words[query] == np.maximum(words[other], 1)).sum(axis=1)
            columns = key[query], x[query], key[other], x[other], equal_words
            columns = [column.astype(np.int64) for column in columns]
            yield pa.record_batch(
                [*columns, pa.nulls(len(query), pa.binary())], _MATCHES_SCHEMA
            )

    def _apart(
        self, query: np.ndarray, other: np.ndarray, key: np.ndarray, x: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Drop self-overlapping pairs. They only count as exact repeats, which are already found."""
        is_disjoint = (key[query] != key[other]) | (
            x[query] - x[other] >= self.min_words
        )
        return query[is_disjoint], other[is_disjoint]

    def _run_ends(
        self,
        key: np.ndarray,
        x: np.ndarray,
        seeds: np.ndarray,
        next_words: np.ndarray,
        words: np.ndarray,
        wanted: np.ndarray,
    ) -> Iterator[dict]:
        """Yield, per document, the forks that diverge after a shared run of :attr:`lone_run` words.

        A run is included only if one of its forks is a query fork.
        """
        preceding_words = words[
            :, self.reach + self.seed_words - self.lone_run : self.reach
        ].T.copy()
        run_hashes, fork_idx = mix64(
            reduce(combine_hashes, preceding_words, seeds)
        ), np.flatnonzero(preceding_words.all(axis=0))
        fork_idx = fork_idx[np.argsort(run_hashes[fork_idx])]

        def any_in_group(fork_idx: np.ndarray, mask: np.ndarray) -> np.ndarray:
            starts = run_starts(run_hashes[fork_idx])
            return np.logical_or.reduceat(mask, starts).repeat(
                np.diff(starts, append=len(fork_idx))
            )

        prev_idx = np.roll(fork_idx, 1)
        fork_idx = fork_idx[
            any_in_group(
                fork_idx,
                (run_hashes[fork_idx] == run_hashes[prev_idx])
                & (next_words[fork_idx] != next_words[prev_idx]),
            )
        ]
        wanted_reversed = np.unpackbits(wanted[fork_idx], axis=1)[:, self.reach :: -1]
        wanted_reversed[:, self.min_words - self.seed_words] = True
        min_lengths = np.maximum(
            wanted_reversed.argmax(axis=1) + self.seed_words, self.lone_run
        )
        has_query = any_in_group(fork_idx, min_lengths < self.min_words)
        run_ends = np.asarray(
            np.rec.fromarrays(
                [x[fork_idx], run_hashes[fork_idx], min_lengths], RUN_END_DTYPE
            )
        )[has_query]
        doc_keys, doc_idx = np.unique(key[fork_idx[has_query]], return_inverse=True)
        return (
            {"key": doc_keys[i], "ends": run_ends[indices].tobytes()}
            for i, indices in positions_by_label(doc_idx)
        )

    def _rejoining(
        self,
        seeds: np.ndarray,
        next_words: np.ndarray,
        words: np.ndarray,
        ahead: np.ndarray,
        is_query: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of (query, earlier) fork pairs that diverge and then share a second seed.

        Forks must be in corpus order. Each pair is yielded once, however many seeds it shares.
        """

        def build_join_keys(fork_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            # Hash each lookahead seed from its own fingerprint and those of its words.
            lookahead_hashes = ahead[fork_idx].astype(np.uint32)
            following_words = words[fork_idx, -self.reach :]
            for offset in range(self.seed_words):
                lookahead_hashes = (
                    lookahead_hashes * 257
                    + following_words[:, offset : offset + lookahead_hashes.shape[1]]
                )
            lookahead_hashes = np.sort(
                np.maximum(lookahead_hashes, 1) * (ahead[fork_idx] > 0), axis=1
            )
            is_distinct = np.diff(lookahead_hashes, axis=1, prepend=np.uint32(0)) > 0
            fork_idx = np.repeat(fork_idx, is_distinct.sum(axis=1))
            join_keys = (
                mix64(seeds[fork_idx] ^ lookahead_hashes[is_distinct]) & ~NEXT_WORD_MASK
                | next_words[fork_idx]
            )
            order = np.argsort(join_keys)
            return join_keys[order], fork_idx[order]

        def find_pairs(
            query_keys: np.ndarray,
            query: np.ndarray,
            source_keys: np.ndarray,
            source_forks: np.ndarray,
        ):
            # Skip entries with the same next word, which sort between the lower and higher ones.
            low, same_start = source_keys.searchsorted(
                [query_keys & ~NEXT_WORD_MASK, query_keys]
            )
            same_end, high = source_keys.searchsorted(
                [query_keys, query_keys | NEXT_WORD_MASK], "right"
            )
            starts = np.concat([low, same_end])
            sizes = np.concat([same_start - low, high - same_end])
            query = np.tile(query, 2)
            range_idx = np.flatnonzero(sizes)
            range_idx = range_idx[np.argsort(query[range_idx])]
            return iter_candidate_pairs(
                query[range_idx], starts[range_idx], sizes[range_idx], source_forks
            )

        order = np.argsort(seeds)
        starts = run_starts(seeds[order])
        has_query = np.logical_or.reduceat(is_query[order], starts)
        candidates = order[has_query.repeat(np.diff(starts, append=len(order)))]
        candidate_seeds = seeds[candidates]
        for start in range(0, len(candidates), _FORKS_AT_ONCE):
            end = min(start + _FORKS_AT_ONCE, len(candidates))
            source_keys, source_forks = build_join_keys(candidates[start:end])
            _, counts = run_length_encode(source_keys & ~NEXT_WORD_MASK)
            query_entries = np.flatnonzero(
                np.repeat(counts > 1, counts) & is_query[source_forks]
            )
            yield from find_pairs(
                source_keys[query_entries],
                source_forks[query_entries],
                source_keys,
                source_forks,
            )
            # Forks of the block's first and last seed may extend past the block boundaries.
            low = candidate_seeds.searchsorted(candidate_seeds[start])
            high = candidate_seeds.searchsorted(candidate_seeds[end - 1], "right")
            boundary_forks = np.concat([candidates[low:start], candidates[end:high]])
            boundary_forks = boundary_forks[is_query[boundary_forks]]
            for chunk_start in range(0, len(boundary_forks), _FORKS_AT_ONCE):
                yield from find_pairs(
                    *build_join_keys(
                        boundary_forks[chunk_start : chunk_start + _FORKS_AT_ONCE]
                    ),
                    source_keys,
                    source_forks,
                )

    def _share_a_seed(
        self, query_words: np.ndarray, source_words: np.ndarray, wanted: np.ndarray
    ) -> np.ndarray:
        """Check, per column, whether the source has a wanted seed near its position in the query."""
        wanted = np.unpackbits(wanted, axis=1).T.astype(bool, order="C")
        max_shift = int(self._width * (1 - self.min_identity))
        source_words = np.pad(
            source_words, ((max_shift, max_shift), (0, 0)), constant_values=1
        )
        seed_matches = np.zeros(
            (self._width - self.seed_words + 1, query_words.shape[1]), bool
        )
        for shift in range(2 * max_shift + 1):
            word_matches = query_words == source_words[shift : shift + self._width]
            seed_matches |= slide(word_matches, self.seed_words, np.logical_and)
        return (seed_matches & wanted[: len(seed_matches)]).any(axis=0)

    def _may_align(
        self, query_words: np.ndarray, source_words: np.ndarray
    ) -> np.ndarray:
        """Check by LCS whether a long enough span through each fork could meet ``min_identity``."""
        required_matches = self.min_identity * np.arange(
            self.reach + self.seed_words + 1, dtype=np.float32
        )
        left_lcs = _prefix_lcs_lengths(
            query_words[: self.reach][::-1], source_words[: self.reach][::-1]
        )
        best_right_scores = (
            _prefix_lcs_lengths(query_words[self.reach :], source_words[self.reach :])
            - required_matches[:, None]
        )
        for longer, shorter in pairwise(best_right_scores[::-1]):
            np.maximum(shorter, longer, out=shorter)
        may_align = np.zeros(query_words.shape[1], bool)
        for length, left_matches in enumerate(left_lcs):
            right_score = best_right_scores[
                max(self.min_words - length, self.seed_words)
            ]
            may_align |= left_matches + right_score > required_matches[length] - 1e-3
        return may_align


def _to_byte_fingerprints(hashes: np.ndarray) -> np.ndarray:
    return np.maximum((hashes >> 56).astype(np.uint8), MIN_WORD_CODE)


def _enforce_min_gap(flags: np.ndarray, gap: int) -> np.ndarray:
    """Greedily select set flags from left to right, keeping them at least ``gap`` apart."""
    # Lookup tables map (flag byte, positions to skip) to the selected bits and the remaining skip.
    byte, skip = np.indices((256, gap))
    selected = np.zeros(byte.shape, np.uint8)
    for bit in reversed(range(8)):
        is_selected = (skip == 0) & (byte >> bit & 1 == 1)
        selected[is_selected] |= 1 << bit
        skip = np.where(is_selected, gap - 1, np.maximum(skip - 1, 0))
    packed = np.packbits(flags)
    transitions = skip.tolist()
    states = accumulate(
        packed.tobytes(),
        lambda state, flag_byte: transitions[flag_byte][state],
        initial=0,
    )
    return np.unpackbits(
        selected[packed, np.fromiter(states, np.intp, len(packed))], count=len(flags)
    )


def _word_histograms(words: np.ndarray) -> np.ndarray:
    """Count each row's words per bin. Histogram intersection is an upper bound on shared words."""
    histograms = np.empty((len(words), _BINS), np.min_scalar_type(words.shape[1]))
    for start in range(0, len(words), _FORKS_AT_ONCE):
        chunk = words[start : start + _FORKS_AT_ONCE]
        bin_idx = (np.arange(len(chunk))[:, None] * _BINS + chunk % _BINS)[chunk > 0]
        counts = np.bincount(bin_idx, minlength=len(chunk) * _BINS)
        histograms[start : start + len(chunk)] = counts.reshape(-1, _BINS)
    return histograms


def iter_candidate_pairs(
    query: np.ndarray, starts: np.ndarray, sizes: np.ndarray, source_forks: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield sorted blocks of distinct pairs of a query fork and an earlier fork in its ranges."""
    offsets = sizes_to_offsets(sizes)
    query_starts = run_starts(query)
    base = query.max(initial=0) + 1
    boundaries = query_starts[
        run_starts(offsets[query_starts] // (4 * _PAIR_BATCH_SIZE))
    ]
    for low, high in pairwise([*boundaries.tolist(), len(query)]):
        range_idx = np.repeat(np.arange(low, high), sizes[low:high])
        other = source_forks[
            starts[range_idx]
            + np.arange(offsets[low], offsets[high])
            - offsets[range_idx]
        ]
        pairs, _ = run_length_encode(
            np.sort((query[range_idx] * base + other)[other < query[range_idx]])
        )
        for block_start in range(0, len(pairs), _PAIR_BATCH_SIZE):
            yield np.divmod(pairs[block_start : block_start + _PAIR_BATCH_SIZE], base)


def coalesce_blocks(blocks: Iterable[Sequence[np.ndarray]]) -> Iterator[np.ndarray]:
    """Concatenate small blocks in order, to amortize the fixed cost of filtering each block."""
    buffer, count = [], 0
    for block in blocks:
        if len(block[0]):
            buffer.append(block)
            count += len(block[0])
        if count >= _PAIR_BATCH_SIZE // 2:
            yield np.concat(buffer, axis=1)
            buffer, count = [], 0
    if buffer:
        yield np.concat(buffer, axis=1)


def _prefix_lcs_lengths(
    query_words: np.ndarray, source_words: np.ndarray
) -> np.ndarray:
    """Return the longest common subsequence (LCS) length of each query prefix with the source.

    Each column is a separate pair, and rows of the result are indexed by prefix length.
    """
    (num_words, num_pairs), source_reversed = (
        query_words.shape,
        source_words[::-1].copy(),
    )
    # Adjacent DP table cells differ by 0 or 1, so one byte holds the deltas for eight columns.
    vertical_deltas, horizontal_deltas = np.zeros(
        (2, num_words, math.ceil(num_pairs / 8)), np.uint8
    )
    for diagonal in range(1, 2 * num_words):
        low = max(diagonal - num_words, 0)
        high = min(diagonal, num_words)
        source_slice = slice(num_words - diagonal + low, num_words - diagonal + high)
        left = vertical_deltas[low:high]
        above = horizontal_deltas[source_slice]
        increments = (
            np.packbits(query_words[low:high] == source_reversed[source_slice], axis=1)
            | left
            | above
        )
        left[:], above[:] = increments ^ above, increments ^ left
    lengths = np.zeros((num_words + 1, num_pairs), np.min_scalar_type(num_words))
    for row, delta in enumerate(
        np.unpackbits(vertical_deltas, axis=1, count=num_pairs)
    ):
        np.add(lengths[row], delta, out=lengths[row + 1])
    return lengths
