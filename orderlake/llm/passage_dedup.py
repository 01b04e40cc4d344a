"""Remove passages that are exact or near duplicates of earlier ones.

This uses the seed-chain-align approach from read mapping. All word k-mers are joined to their
earlier occurrences, the matches of each document pair are chained, and the words around each chain
are aligned. Initially, each occurrence is matched only with the first and the previous occurrence,
so a passage in a million documents produces about a million chains instead of all pairs.

Those two sources may contain only part of the passage, so every minimum-length window is also
linked to its first occurrence. This finds all exact duplicates regardless of seed frequency.
Anything both steps miss is searched for among all earlier occurrences by
:mod:`orderlake.llm.forks` and :mod:`orderlake.llm.lone_runs`.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    greatest,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from orderlake.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    lexicographic_argsort,
    sizes_to_offsets,
    to_record_batch,
    run_starts,
    iter_struct_lists,
    split_batches_by_text_size,
)
from orderlake.llm.chaining import (
    LOOKAHEAD,
    Alignment,
    align_chain,
    find_chains,
    may_contain_passages,
)
from orderlake.llm.forks import ForkSearch, fork_anchors, find_fork_matches, seed_marks
from orderlake.llm.frames import (
    KeyedRows,
    join_shared,
    prefilter_by_keys,
    spark_schema,
    stored_step,
)
from orderlake.llm.lone_runs import LoneRunSearch, shard_run_ends
from orderlake.llm.occurrences import (
    NEXT_WORD_BITS,
    Links,
    link_to_first_occurrence,
    link_runs,
    map_links,
    shard_count,
)
from orderlake.llm.spans import cut, merge_spans
from orderlake.llm.words import WHITE_SPACE, hash_words_ignore_case

_PASSAGES_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("key", "source", *Alignment._fields)}
)
_CHAINS_SCHEMA = pa.schema(
    {name: pa.int64() for name in ("key", "source", "low", "high")}
    | {"chain": pa.binary()}
)
_IS_SPACE = np.isin(np.arange(256), list(WHITE_SPACE))

_WORD_DTYPE = np.dtype("<u4")
_POSITION_DTYPE = np.dtype("<i4")

# Source excerpts are large, so chains are aligned in passes that each release their storage.
_NUM_PASSES = 2
_CHAIN_BATCH_SIZE = 2**9


@dataclass(frozen=True)
class PassageSearchConfig:
    """Parameters for duplicate passage detection.

    A passage has at least ``min_words`` words, of which a fraction of at least ``min_identity`` is
    unchanged. Every n-gram of ``seed_words`` words is a seed; three-word seeds still match when
    every fourth word is changed. Alignment extends up to ``reach_words`` beyond a chain's outermost
    seeds, and the penalty for a gap of that size equals the score of one seed.
    """

    min_words: int = 50
    min_identity: float = 0.75
    seed_words: int = 3
    reach_words: int = 64


def find_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per alignment of a passage with an earlier one, instead of the input rows.

    Returns ``doc_id, source_id``, the word spans ``start, end`` and ``source_start, source_end``,
    and ``equal_words``. Edge cases are handled as in :func:`remove_repeated_passages`.
    """
    corpus = KeyedRows(docs)
    passages = corpus.with_ids(
        corpus.with_ids(_passages(corpus.texts(), config), "key"), "source"
    )
    return passages.withColumnsRenamed({"key": "doc_id", "source": "source_id"})


def remove_repeated_passages(
    docs: DataFrame, config: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove passages from ``text`` that occur under a lower ``doc_id`` or earlier in the same text.

    Adds ``removed`` (the word spans), ``n_removed_words`` (their total length), ``source_id`` (their
    earliest source document) and ``is_source`` (whether later text repeats a passage of this one).
    Comparison ignores ASCII case and whitespace. Texts with nothing to remove are unchanged,
    including null, empty and short ones. Among duplicate rows, one keeps its text.
    """
    corpus = KeyedRows(docs)
    removals = corpus.with_ids(_outcomes(corpus.texts(), config), "source_id")

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_word_spans, texts.to_pylist(), iter_struct_lists(spans)),
            pa.binary(),
        )

    # Prevent Catalyst from duplicating the UDF into downstream filters, each with its own Python worker.
    remove_spans = remove_spans.asNondeterministic()
    affected_text = when(col("removed").isNotNull(), col("text").cast("binary"))
    removed = coalesce("removed", array())
    n_removed_words = aggregate(
        removed, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return corpus.attach(removals).withColumns(
        {
            "text": coalesce(
                remove_spans(affected_text, "removed").cast("string"), "text"
            ),
            "removed": removed,
            "n_removed_words": n_removed_words,
            "is_source": col("is_source").isNotNull(),
        }
    )


@stored_step
def _outcomes(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    passages = _passages(texts, config)
    removals = passages.groupBy("key").agg(
        merge_spans().alias("removed"), F.min("source").alias("source_id")
    )
    sources = passages.select(col("source").alias("key"), lit(True).alias("is_source"))
    return removals.join(sources.distinct(), "key", "full")


@stored_step
def _passages(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    seeded = _seeded(texts, config)
    exact = _exact_passages(
        prefilter_by_keys(texts, seeded.filter("may_repeat")), config
    ).alias("exact")
    chains = seeded.select(_CHAINS_SCHEMA.names).dropna()
    pass_id = pmod(xxhash64("source"), _NUM_PASSES)
    pass_results = (
        _aligned_passages(texts, chains.filter(pass_id == i), config)
        for i in range(_NUM_PASSES)
    )
    aligned = reduce(DataFrame.union, pass_results)
    marks = seeded.select("key", "marks").dropna()
    remaining_chains = _remaining_chains(
        texts, marks, aligned.unionByName(exact), config
    )
    # Extend the reach: these chains end at a passage's last fork, before a full run of matching words.
    extended_config = replace(config, reach_words=config.reach_words + config.min_words)
    aligned = aligned.union(
        _aligned_passages(texts, remaining_chains, extended_config).distinct()
    ).alias("aligned")
    is_contained = "exact.key = aligned.key AND exact.start >= aligned.start AND exact.end <= aligned.end"
    return aligned.unionByName(exact.join(aligned, expr(is_contained), "anti"))


@stored_step
def _exact_passages(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    def select_pairs(
        key: np.ndarray, x: np.ndarray, first_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Treat periodic text as one self-overlapping repeat instead of one repeat per period.
        later_idx, first_idx = link_to_first_occurrence(key, x, first_idx)
        return later_idx, np.where(
            _is_nearby_repeat(key, x, later_idx, config), later_idx - 1, first_idx
        )

    def merge_windows(links: Links) -> pa.RecordBatch:
        (key, x, source, y), window_counts = links.runs()
        lengths = window_counts + config.min_words - 1
        columns = key, source, x, x + lengths, y, y + lengths, lengths
        return pa.record_batch(
            [column.astype(np.int64) for column in columns], _PASSAGES_SCHEMA
        )

    return map_links(
        link_runs(texts, config.min_words, select_pairs),
        merge_windows,
        _PASSAGES_SCHEMA,
    )


def _is_nearby_repeat(
    key: np.ndarray, x: np.ndarray, later_idx: np.ndarray, config: PassageSearchConfig
) -> np.ndarray:
    """Flag occurrences that start less than ``min_words`` after the previous one in their document."""
    return (key[later_idx - 1] == key[later_idx]) & (
        x[later_idx] - x[later_idx - 1] < config.min_words
    )


@stored_step
def _aligned_passages(
    texts: DataFrame, chains: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    def align_shard(rows: pa.Table) -> pa.Table:
        documents = rows.select(["key", "text"]).drop_null()
        passages = _align_excerpts(
            documents, rows.drop_columns("text").drop_null(), config
        )
        return pa.Table.from_batches(
            [to_record_batch(list(passages), _PASSAGES_SCHEMA)]
        )

    excerpts = _join_source_excerpts(chains, texts, config)
    rows = excerpts.unionByName(
        prefilter_by_keys(texts, chains), allowMissingColumns=True
    )
    sharded = rows.withColumn("shard", pmod(xxhash64("key"), shard_count(texts)))
    return sharded.groupBy("shard").applyInArrow(
        align_shard, spark_schema(_PASSAGES_SCHEMA)
    )


@stored_step
def _seeded(texts: DataFrame, config: PassageSearchConfig) -> DataFrame:
    """Return chain rows for the most likely sources, plus rows with each document's seed flags.

    Matching a seed with its first and previous occurrence is a fast path. The flags in ``marks``
    show where it has further occurrences, all of which :func:`_remaining_chains` searches.
    """

    def select_pairs(
        key: np.ndarray, x: np.ndarray, first_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Link each first occurrence to itself so that it is also flagged as recurring in its document.
        self_links = run_starts(first_idx)
        later_idx, first_idx = link_to_first_occurrence(key, x, first_idx)
        previous_idx = later_idx - 1
        # Within periodic text, only the first period is matched with the first occurrence.
        link_both = ~_is_nearby_repeat(key, x, later_idx, config) & (
            first_idx != previous_idx
        )
        return np.concat([later_idx, later_idx[link_both], self_links]), np.concat(
            [previous_idx, first_idx[link_both], self_links]
        )

    def build_shard_chains(links: Links) -> pa.RecordBatch:
        links = links.take((links.key != links.source) | (links.x != links.y))
        return _build_chains(_select_anchors(links, config), config)

    links = link_runs(texts, config.seed_words, select_pairs, NEXT_WORD_BITS)
    chains = map_links(links, build_shard_chains, _CHAINS_SCHEMA)
    return chains.unionByName(
        seed_marks(links, _build_fork_search(config)), allowMissingColumns=True
    )


@stored_step
def _remaining_chains(
    texts: DataFrame,
    marks: DataFrame,
    known_passages: DataFrame,
    config: PassageSearchConfig,
) -> DataFrame:
    """Find chains against every earlier text that could add to ``known_passages``."""

    def build_shard_chains(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_build_chains(fork_anchors(rows), config)])

    shard = pmod(xxhash64("key", "source"), shard_count(texts))
    forks = find_fork_matches(texts, marks, known_passages, _build_fork_search(config))
    matches = forks.drop("ends").dropna().withColumn("shard", shard)
    chains = matches.groupBy("shard").applyInArrow(
        build_shard_chains, spark_schema(_CHAINS_SCHEMA)
    )
    return chains.union(
        _find_single_run_chains(texts, forks.select("key", "ends").dropna(), config)
    )


def _find_single_run_chains(
    texts: DataFrame, ends: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Return a one-match chain for each passage seeded by a single run of matching words."""
    reach = config.min_words + LOOKAHEAD
    search = LoneRunSearch(
        config.min_words, config.min_identity, config.seed_words, reach
    )

    def build_shard_chains(rows: pa.Table) -> pa.Table:
        chains = [
            (key, source, y, y, np.array([x, y], _POSITION_DTYPE).tobytes())
            for key, x, source, y in search.matches(rows)
        ]
        return pa.Table.from_batches([to_record_batch(chains, _CHAINS_SCHEMA)])

    sharded = shard_run_ends(texts, ends, search)
    return sharded.groupBy("shard").applyInArrow(
        build_shard_chains, spark_schema(_CHAINS_SCHEMA)
    )


def _build_fork_search(config: PassageSearchConfig) -> ForkSearch:
    reach = max(config.reach_words, config.min_words)
    return ForkSearch(config.min_words, config.min_identity, config.seed_words, reach)


def _build_chains(anchors: Links, config: PassageSearchConfig) -> pa.RecordBatch:
    """Chain the matches of each document pair. A pair's matches must be contiguous in ``anchors``."""
    (key, x, source, y), rows = anchors, []
    bounds = np.append(run_starts(key, source), len(key))
    starts, ends = bounds[:-1], bounds[1:]
    # Matches form one chain if they advance in both documents and outscore their gap penalties.
    dx, dy = np.diff(x), np.diff(y)
    breaks = sizes_to_offsets(
        (dx <= 0) | (dy <= 0) | (dx + dy >= 2 * config.reach_words)
    )
    is_single_chain = breaks[starts] == breaks[ends - 1]
    metadata = key[starts], source[starts], y[starts], y[ends - 1]
    columns = [column.astype(np.int64) for column in metadata]
    columns.append(
        to_binary_array(
            np.stack([x, y], axis=1).astype(_POSITION_DTYPE).ravel(), 2 * bounds
        )
    )
    for start, end in zip(
        starts[~is_single_chain].tolist(), ends[~is_single_chain].tolist()
    ):
        matches = list(zip(x[start:end].tolist(), y[start:end].tolist()))
        for chain in find_chains(matches, 1 / (2 * config.reach_words)):
            packed = np.array(chain, _POSITION_DTYPE).tobytes()
            rows.append((key[start], source[start], chain[0][1], chain[-1][1], packed))
    single_chains = pa.record_batch(columns, _CHAINS_SCHEMA).filter(is_single_chain)
    return pa.concat_batches([single_chains, to_record_batch(rows, _CHAINS_SCHEMA)])


def _select_anchors(links: Links, config: PassageSearchConfig) -> Links:
    """Select the seed matches to use as alignment anchors.

    Isolated seeds often match by chance, whereas a minimum-length passage shares about a dozen. Each
    match therefore needs a second one, on other words, that could be in the same minimum-length
    passage.
    """
    runs, lengths = links.runs()
    order = lexicographic_argsort(runs.key, runs.source, runs.x)
    (key, x, source, y), lengths = runs.take(order), lengths[order]
    last_x, diagonal = x + lengths - 1, x - y
    supported = lengths > config.seed_words
    left = right = np.arange(len(x))
    while len(left):
        left = left[right + 1 < len(x)]
        right = right[right + 1 < len(x)] + 1
        in_range = (key[left] == key[right]) & (source[left] == source[right])
        in_range &= x[right] - last_x[left] < config.min_words
        left, right = left[in_range], right[in_range]
        compatible = abs(diagonal[left] - diagonal[right]) <= config.min_words * (
            1 - config.min_identity
        )
        compatible &= last_x[right] - x[left] >= config.seed_words
        supported[left[compatible]] = supported[right[compatible]] = True

    # Downsample each run to seeds that are still close enough to be chained.
    step = max(config.reach_words // 4, 1)
    counts = supported * ((lengths - 1) // step + 1)
    run_idx = np.repeat(np.arange(len(x)), counts)
    seed_offsets = (np.arange(len(run_idx)) - sizes_to_offsets(counts)[run_idx]) * step
    return Links(
        key[run_idx],
        x[run_idx] + seed_offsets,
        source[run_idx],
        y[run_idx] + seed_offsets,
    )


def _join_source_excerpts(
    chains: DataFrame, texts: DataFrame, config: PassageSearchConfig
) -> DataFrame:
    """Join each chain to its source's word hashes, up to ``reach_words`` beyond either end."""
    words = _hash_documents(texts, chains.select(col("source").alias("key")))
    start = greatest(col("low") - config.reach_words, lit(0))
    length = col("high") + config.seed_words + config.reach_words - start
    excerpt = substring(
        col("words"), start * _WORD_DTYPE.itemsize + 1, length * _WORD_DTYPE.itemsize
    )
    joined = join_shared(chains, words.withColumnRenamed("key", "source"), "source")
    return joined.select(
        "key", "source", "chain", start.alias("start"), excerpt.alias("words")
    )


def _hash_documents(texts: DataFrame, keys: DataFrame) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            yield pa.record_batch(
                {"key": batch["key"], "words": _encode_word_hashes(batch["text"])}
            )

    return prefilter_by_keys(texts, keys).mapInArrow(encode, "key long, words binary")


def _encode_word_hashes(texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_words_ignore_case(texts)
    return to_binary_array(hashes.astype(_WORD_DTYPE), offsets)


def _align_excerpts(
    documents: pa.Table, excerpts: pa.Table, config: PassageSearchConfig
) -> Iterator[tuple]:
    hashes, offsets = hash_words_ignore_case(documents["text"].combine_chunks())
    keys = documents["key"].to_numpy()
    words = hashes.astype(_WORD_DTYPE)
    key_order = np.argsort(keys)
    short_hashes = _truncate_hashes(words)
    for batch in excerpts.to_batches(_CHAIN_BATCH_SIZE):
        metadata = np.stack(
            [batch[name].to_numpy() for name in ("key", "source", "start")], axis=1
        )
        source_words, source_offsets = _flatten_binary_rows(batch["words"], _WORD_DTYPE)
        matches, chain_offsets = _flatten_binary_rows(batch["chain"], _POSITION_DTYPE)
        doc_idx = key_order[keys.searchsorted(metadata[:, 0], sorter=key_order)]
        doc_starts = offsets[doc_idx]
        doc_ends = offsets[doc_idx + 1]
        max_lengths = np.ceil(
            np.diff(source_offsets) / max(config.min_identity, 1e-6)
        ).astype(np.int64)
        lows = np.maximum(
            doc_starts + matches[chain_offsets[:-1]] - max_lengths, doc_starts
        ).tolist()
        highs = np.minimum(
            doc_starts + matches[chain_offsets[1:] - 2] + max_lengths, doc_ends
        ).tolist()
        contexts = (short_hashes[low:high] for low, high in zip(lows, highs))
        thresholds = config.min_identity, config.min_words
        for i in np.flatnonzero(
            may_contain_passages(
                contexts, _truncate_hashes(source_words), source_offsets, *thresholds
            )
        ).tolist():
            key, source, start = metadata[i].tolist()
            chain = (
                matches[chain_offsets[i] : chain_offsets[i + 1]].reshape(-1, 2).tolist()
            )
            # Text that overlaps its own source must match exactly, or unique words would be removed too.
            overlaps = key == source and min(x - y for x, y in chain) < config.min_words
            for alignment in align_chain(
                words[doc_starts[i] : doc_ends[i]],
                source_words[source_offsets[i] : source_offsets[i + 1]],
                [(x, y - start) for x, y in chain],
                1 if overlaps else config.min_identity,
                config.min_words,
            ):
                if alignment.end - alignment.start >= config.min_words:
                    source_span = (
                        alignment.source_start + start,
                        alignment.source_end + start,
                    )
                    yield key, source, alignment.start, alignment.end, *source_span, alignment.equal_words


def _flatten_binary_rows(
    rows: pa.Array, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_binary_buffers(rows)
    return data.view(dtype), offsets // dtype.itemsize


def _truncate_hashes(words: np.ndarray) -> np.ndarray:
    return words.astype(np.uint16).astype(np.intp)


def _remove_word_spans(
    text: bytes | None, spans: list[tuple[int, int]]
) -> bytes | None:
    """Remove the given word spans, including each span's trailing whitespace."""
    if not spans:
        return text
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    return cut(text, word_starts[np.array(spans)].tolist())
