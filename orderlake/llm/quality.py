"""Quality filtering by perplexity under an n-gram model of trusted text, as in CCNet.

The model keeps its full training vocabulary and is never collected or broadcast. N-gram weights
are sharded by their last two tokens, and unigram weights by the token itself. Document n-grams are
shuffled to the same shards. Each shard sums the weights per document, and the partial sums are
aggregated to compute the perplexity.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    exp,
    explode,
    expr,
    get,
    lit,
    make_valid_utf8,
    percentile,
    pmod,
    sequence,
    when,
    xxhash64,
)

from orderlake.llm.arrays import (
    sizes_to_offsets,
    pack,
    positions_by_label,
    to_record_batch,
    fast_mod,
    assign_shards,
    split_batches_by_text_size,
    iter_releasing_memory,
    unpack,
    unpack_all,
)
from orderlake.llm.frames import (
    KeyedRows,
    estimate_input_bytes,
    partition_labels,
    saved_for_now,
    spark_schema,
    stored,
    write_bucketed_table,
    stored_step,
    task_count,
)
from orderlake.llm.grams import (
    WeightTable,
    by_shard,
    shard_hashes,
    hash_grams,
    pack_indexed_grams,
    suffix_hashes,
    unpack_grams,
    unpack_hashes,
)
from orderlake.llm.kneser_ney import (
    COUNTS_SCHEMA,
    START,
    WEIGHT_PER_NAT,
    WEIGHTS_SCHEMA,
    NgramCounts,
    merge_counts,
    count_by_shard,
    estimate_weights,
)
from orderlake.llm.word_classes import extract_ngrams
from orderlake.operators.joins import lookup_join
from orderlake.session import checkpoint_to_storage

_PARTIAL_COUNTS_SCHEMA = COUNTS_SCHEMA.append(pa.field("wave", pa.int32()))
_POSTINGS_SCHEMA = pa.schema(
    {
        "lang": pa.int64(),
        "shard": pa.int64(),
        "origin": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
        "length": pa.int32(),
        "tokens": pa.binary(),
        "grams": pa.binary(),
    }
)
_PARTIAL_SUMS_SCHEMA = pa.schema(
    {
        "lang": pa.int64(),
        "origin": pa.int64(),
        "keys": pa.binary(),
        "counts": pa.binary(),
        "sums": pa.binary(),
    }
)

# Each batch sends a separate token list to every shard, so fewer shards mean smaller postings.
_NGRAMS_PER_SHARD = 2_500_000
_INPUT_BYTES_PER_TASK = 32 * 2**20
_TRAINING_BYTES_PER_SHARD = 2 * 2**20
_GRAMS_AT_ONCE = 2**14

# N-grams are larger than their source text, so counts and weights are computed in several passes.
_TRAINING_PASSES = 6
_PASSES_PER_SCAN = 2


@dataclass(frozen=True)
class QualityFilterConfig:
    """Settings for the n-gram order and the perplexity threshold.

    One in every ``held_out_one_in`` trusted texts is held out from training. Each language's
    threshold is ``margin`` times the ``quantile`` of its held-out perplexities. A document may
    exceed it by ``slack`` nats in total, so a short text is not rejected for one unlikely word.
    """

    order: int = 3
    held_out_one_in: int = 5
    quantile: float = 0.95
    margin: float = 2.0
    slack: float = 20.0


@dataclass(frozen=True)
class LanguageModel:
    """A sharded n-gram language model.

    ``table`` holds packed ``grams`` and ``weights`` per ``lang``, bucketed by ``shard``. Shards are
    identified by their ``partition_labels``, so each one maps to its own bucket.
    """

    order: int
    shards: int
    table: DataFrame


def score_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    config: QualityFilterConfig = QualityFilterConfig(),
) -> DataFrame:
    """Add ``n_tokens, perplexity, threshold`` and ``kept`` to ``(doc_id, text, lang)``.

    ``trusted_ids`` holds the ``doc_id`` of known high-quality texts, all of which are used. Null,
    duplicate and unknown ids are ignored. A null language is treated as a separate language. A
    language without trusted text has no perplexity or threshold, and its documents are kept. Null,
    empty and blank texts have no perplexity and are rejected. Duplicate rows get the same result.
    """
    corpus = KeyedRows(docs)
    doc_id = col("doc_id").cast("long")
    texts = corpus.texts(language_code("lang"), doc_id)
    texts = texts.withColumn("text", make_valid_utf8("text"))
    return corpus.attach(_judge(texts, trusted_ids.select(doc_id), config))


def select_trusted_documents(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of documents labelled as high quality and not labelled as toxic."""
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def language_code(column: str) -> Column:
    """Hash a language name, including null, to an integer that is cheaper to shuffle and compare."""
    return xxhash64(col(column).cast("string")).alias("lang")


def count_ngrams(
    texts: DataFrame, order: int, materialize: Callable[[DataFrame], DataFrame] = stored
) -> NgramCounts:
    """Count all n-grams in ``(text, lang)``, saving each pass's counts with ``materialize``.

    ``lang`` must be a :func:`language_code`.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    bytes_per_pass = estimate_input_bytes(texts) // _TRAINING_PASSES
    num_shards = task_count(
        texts.sparkSession, bytes_per_pass, _TRAINING_BYTES_PER_SHARD
    )

    def count_partition(
        pass_ids: range, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(split_batches_by_text_size(batches)):
            tokens, grams, _ = extract_ngrams(batch["text"], order)
            gram_passes = np.where(
                (tokens != START)[grams[0]], (tokens % _TRAINING_PASSES)[grams[1]], -1
            )
            for pass_id in pass_ids:
                rows = count_by_shard(
                    tokens[grams.compress(gram_passes == pass_id, axis=1)], num_shards
                )
                rows = [row | {"lang": lang, "wave": pass_id} for row in rows]
                yield to_record_batch(rows, _PARTIAL_COUNTS_SCHEMA)

    texts = texts.select("text", "lang")
    schema = spark_schema(_PARTIAL_COUNTS_SCHEMA)
    totals = []
    for first_pass in range(0, _TRAINING_PASSES, _PASSES_PER_SCAN):
        pass_ids = range(_TRAINING_PASSES)[first_pass : first_pass + _PASSES_PER_SCAN]
        with saved_for_now(
            texts.mapInArrow(partial(count_partition, pass_ids), schema)
        ) as partials:
            totals += [
                materialize(merge_counts(partials.filter(col("wave") == i), num_shards))
                for i in pass_ids
            ]
    return NgramCounts(order, num_shards, totals)


def train_language_model(
    counts: NgramCounts, release_counts: Callable[[int], None] = lambda pass_id: None
) -> LanguageModel:
    """Train a Kneser-Ney model per language, stored in shards of bounded size.

    ``release_counts`` is called with the index of each pass once its counts are no longer needed.
    """
    all_counts = reduce(DataFrame.union, counts.waves)
    spark = all_counts.sparkSession
    num_grams = all_counts.agg(F.sum("kinds")).first()[0] or 0
    num_shards = task_count(spark, num_grams, _NGRAMS_PER_SHARD)
    shard_label = get(partition_labels(spark, num_shards), col("shard").cast("int"))
    weights = (
        df.withColumn("shard", shard_label)
        for df in estimate_weights(counts, num_shards, release_counts)
    )
    parts = (
        by_shard(df.repartition(num_shards, "shard"), _merged, WEIGHTS_SCHEMA)
        for df in weights
    )
    return LanguageModel(
        counts.order,
        num_shards,
        write_bucketed_table(spark, parts, num_shards, "shard"),
    )


def score_texts(
    texts: DataFrame, model: LanguageModel, waves: int | None = None
) -> DataFrame:
    """Return ``(key, lang, n_tokens, loss)`` for ``(key, text, lang)``; loss is in nats, or null.

    The n-grams are larger than the input files, so they are shuffled in ``waves`` passes to limit
    peak shuffle storage. Each pass costs one scan. By default, a small input takes a single pass,
    and models with many shards, whose postings pack less efficiently, take the most passes.
    """
    input_bytes = estimate_input_bytes(texts)
    task_bytes = _INPUT_BYTES_PER_TASK // 4
    waves = waves or min(
        input_bytes // task_bytes + 1, (3 if model.shards < 32 else 5) * model.order
    )
    slices = max(round(input_bytes / waves / _INPUT_BYTES_PER_TASK / model.shards), 1)
    # Each pass keeps only a fraction of an input split, so coalesce splits to fill the batches.
    tasks = task_count(texts.sparkSession, input_bytes // waves, task_bytes)
    pass_id = pmod(xxhash64("key"), lit(waves))
    pass_inputs = (texts.filter(pass_id == i).coalesce(tasks) for i in range(waves))
    return reduce(
        DataFrame.union, (_score_wave(df, model, slices) for df in pass_inputs)
    )


def _merged(rows: pa.Table) -> Iterator[dict]:
    """Merge a shard's weights into small rows, sorted by hash to keep the deltas small."""
    hashes = unpack_hashes(rows["grams"].to_pylist())
    weights = unpack_all(rows["weights"], np.int32)
    shard = rows["shard"][0].as_py()
    for indices in np.array_split(
        np.argsort(hashes, kind="stable"), len(hashes) // _GRAMS_AT_ONCE + 1
    ):
        yield from shard_hashes(
            hashes[indices], np.full(len(indices), shard), weights=weights[indices]
        )


@stored_step
def _score_wave(texts: DataFrame, model: LanguageModel, slices: int) -> DataFrame:
    """Score one pass of texts. Each task loads one model shard and streams its postings.

    Shards are replicated for each slice of the texts, so tasks stay small even when n-gram
    frequencies are skewed. The partial sums are then grouped by source batch while still packed.
    """
    order, num_shards = model.order, model.shards

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(split_batches_by_text_size(batches)):
            rows = [
                row | {"lang": lang}
                for row in _build_postings(batch, order, num_shards, slices)
            ]
            yield to_record_batch(rows, _POSTINGS_SCHEMA)

    def score_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row for batch in iter_releasing_memory(batches) for row in batch.to_pylist()
        )
        for _, group in groupby(rows, itemgetter("shard", "lang")):
            yield to_record_batch(
                list(_compute_partial_sums(group)), _PARTIAL_SUMS_SCHEMA
            )

    postings = texts.select("key", "text", "lang").mapInArrow(
        emit_postings, spark_schema(_POSTINGS_SCHEMA)
    )
    partial_sums = (
        _join_weights(postings, model, num_shards * slices)
        .sortWithinPartitions("shard", "lang", col("weights").isNull())
        .mapInArrow(score_postings, spark_schema(_PARTIAL_SUMS_SCHEMA))
        .groupBy("lang", "origin")
        .applyInArrow(
            _merge_partial_sums, "key long, lang long, positions long, weight long"
        )
    )
    # Each position is emitted twice, and two positions per text are the padding and end marker.
    return partial_sums.groupBy("key", "lang").agg(
        expr("sum(positions) DIV 2 - 2").alias("n_tokens"),
        (-F.sum("weight") / WEIGHT_PER_NAT).alias("loss"),
    )


def _join_weights(postings: DataFrame, model: LanguageModel, tasks: int) -> DataFrame:
    """Combine posting and weight rows, partitioned by shard.

    Shard ids beyond the model's shard count are replicas. One placeholder posting per shard joins
    to that shard's weights. Unlike a union, the join preserves the model's bucketing, which avoids
    writing a second copy of the model to shuffle storage.
    """
    spark = postings.sparkSession
    weights = model.table
    shard_label = get(partition_labels(spark, tasks), col("shard").cast("int"))
    if tasks > model.shards:
        shard_id = (
            array_position(partition_labels(spark, model.shards), col("shard")) - 1
        )
        replica_ids = sequence(shard_id, lit(tasks - 1), lit(model.shards))
        weights = weights.withColumn("shard", explode(replica_ids)).withColumn(
            "shard", shard_label
        )
    placeholders = spark.range(tasks, numPartitions=1).toDF("shard")
    sharded = postings.unionByName(placeholders, allowMissingColumns=True).withColumn(
        "shard", shard_label
    )
    sharded = sharded.repartition(tasks, "shard")
    join_condition = expr("posted.shard = model.shard AND posted.lang IS NULL")
    joined = sharded.alias("posted").join(
        weights.hint("merge").alias("model"), join_condition, "left"
    )
    common_cols = [name for name in WEIGHTS_SCHEMA.names if name in postings.columns]
    coalesced = (
        coalesce(f"posted.{name}", f"model.{name}").alias(name) for name in common_cols
    )
    return joined.select(
        *coalesced, *postings.drop(*common_cols).columns, "weights"
    ).dropna(subset="lang")


@stored_step
def _judge(
    texts: DataFrame, trusted_ids: DataFrame, config: QualityFilterConfig
) -> DataFrame:
    # Split on the text hash so that duplicates of a held-out text cannot leak into training.
    is_held_out = pmod(xxhash64("text"), lit(config.held_out_one_in)) == 0
    with ExitStack() as training_stack:
        pass_stacks = []

        def materialize(pass_counts: DataFrame) -> DataFrame:
            pass_stacks.append(training_stack.enter_context(ExitStack()))
            return pass_stacks[-1].enter_context(saved_for_now(pass_counts))

        with saved_for_now(
            lookup_join(texts, trusted_ids, ["doc_id"], "semi")
        ) as trusted_texts:
            held_out_keys = checkpoint_to_storage(
                trusted_texts.filter(is_held_out).select("key")
            )
            counts = count_ngrams(
                trusted_texts.filter(~is_held_out), config.order, materialize
            )
        model = train_language_model(
            counts, lambda pass_id: pass_stacks[pass_id].close()
        )

    num_predictions = col("n_tokens") + 1
    scores = score_texts(texts, model).withColumn(
        "entropy", when(col("n_tokens") > 0, col("loss") / num_predictions)
    )
    # Rounding bounds the number of distinct values that an exact percentile keeps in memory.
    entropy_quantile = percentile(F.round("entropy", 3), config.quantile)
    limits = scores.join(held_out_keys, "key").groupBy("lang")
    limits = checkpoint_to_storage(
        limits.agg((entropy_quantile + math.log(config.margin)).alias("limit"))
    )
    is_within_limit = col("entropy") <= col("limit") + config.slack / num_predictions
    return lookup_join(scores, limits, ["lang"], "left").select(
        "key",
        "n_tokens",
        exp("entropy").alias("perplexity"),
        exp("limit").alias("threshold"),
        coalesce(is_within_limit, col("n_tokens") > 0).alias("kept"),
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        langs, lang_indices = np.unique(batch["lang"].to_numpy(), return_inverse=True)
        for lang_index, row_indices in positions_by_label(lang_indices):
            yield int(langs[lang_index]), batch.take(row_indices)


def _build_postings(
    batch: pa.RecordBatch, order: int, num_shards: int, slices: int
) -> Iterator[dict]:
    """Yield each position's unigram and n-gram, grouped by the shard that holds their weights."""
    tokens, grams, offsets = extract_ngrams(batch["text"], order)
    keys = batch["key"].to_numpy()
    base_task_ids = np.repeat(
        assign_shards(keys, slices) * num_shards, np.diff(offsets)
    )
    unigram_shards = fast_mod(hash_grams(tokens[None]), num_shards).take(grams[0])
    chunks = np.array_split(grams[:2], grams.shape[1] // _GRAMS_AT_ONCE + 1, axis=1)
    bigram_shards = np.concat(
        [fast_mod(hash_grams(tokens.take(chunk)), num_shards) for chunk in chunks]
    )
    for posting_grams, shard_ids in (grams[:1], unigram_shards), (grams, bigram_shards):
        for task_id, positions in positions_by_label(base_task_ids + shard_ids):
            counts = np.diff(positions.searchsorted(offsets))
            yield pack_indexed_grams(tokens, posting_grams.take(positions, axis=1)) | {
                "shard": task_id,
                "origin": int(keys[0]),
                "keys": pack(keys[counts > 0]),
                "counts": pack(counts[counts > 0]),
            }


def _compute_partial_sums(rows: Iterator[dict]) -> Iterator[tuple]:
    """Sum weights per text for one language and shard. Any weight rows must precede the postings."""
    table = None
    for has_weights, group in groupby(rows, lambda row: row["weights"] is not None):
        if has_weights:
            table = WeightTable(list(group))
            continue
        for row in group:
            sums = None
            if table is not None:
                offsets = sizes_to_offsets(unpack(row["counts"], np.int64))
                weights = _score_ngrams(*unpack_grams(row), table)
                sums = pack(np.add.reduceat(weights, offsets[:-1], dtype=np.int64))
            yield row["lang"], row["origin"], row["keys"], row["counts"], sums


def _score_ngrams(
    tokens: np.ndarray, grams: np.ndarray, table: WeightTable
) -> np.ndarray:
    def sum_weights(suffixes: list[np.ndarray]) -> np.ndarray:
        return sum(map(table.weights_of, suffixes))

    # The unigram posting accounts for the weights of the two shortest suffixes.
    if len(grams) == 1:
        return sum_weights(suffix_hashes(tokens[None])).take(grams[0])
    return sum_weights(suffix_hashes(tokens.take(grams))[2:])


def _merge_partial_sums(partials: pa.Table) -> pa.Table:
    keys = unpack_all(partials["keys"], np.int64)
    counts = unpack_all(partials["counts"], np.int64)
    has_model = not partials["sums"].null_count
    sums = (
        unpack_all(partials["sums"], np.int64)
        if has_model
        else pa.nulls(len(keys), pa.int64())
    )
    langs = np.full(len(keys), partials["lang"][0].as_py())
    rows = pa.table({"key": keys, "lang": langs, "positions": counts, "weight": sums})
    by_text = rows.group_by(["key", "lang"], use_threads=False)
    totals = by_text.aggregate([("positions", "sum"), ("weight", "sum")])
    return totals.rename_columns({"positions_sum": "positions", "weight_sum": "weight"})
