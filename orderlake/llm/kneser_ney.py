"""Estimation of interpolated modified Kneser-Ney models (Chen and Goodman), one per language.

The n-grams of each order are grouped by suffix to look up lower-order probabilities, and then by
context to compute context totals. They are shuffled in packed form; see :mod:`orderlake.llm.grams`.

With a context ``h`` whose backoff mass is ``b(h)``, and ``h'`` for ``h`` without its first token,

    p(w | h) = share(h w) + b(h) p(w | h') = p(w | h') * b(h) * (1 + share(h w) / (b(h) p(w | h'))).

The last factor is 1 for an unseen n-gram, and ``b(h)`` is 1 for an unseen context. So the log
probability of a text is a plain sum of weights over the n-grams of all orders that end at each of
its positions. Scoring is then a join and a sum, with no backoff lookups across shards.

Most contexts occur once, and all of those have the same backoff. That default (``usual``) is added
to the same n-gram's event weight, so only the other contexts need a separate weight.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lead, ln, rint, try_divide, when

from orderlake.llm.arrays import pack, positions_by_label, unpack_all
from orderlake.llm.frames import saved_for_now
from orderlake.llm.grams import (
    by_row,
    by_shard,
    shard_hashes,
    distinct_grams,
    hash_grams,
    pack_grams,
    suffix_hashes,
    unpack_all_grams,
    unpack_hashes,
)
from orderlake.operators.joins import lookup_join

START, END = 1, 2

# Weights are fixed-point integers, so their sums do not depend on summation order.
WEIGHT_PER_NAT = 2**16

_GRAM_FIELDS = {"lang": pa.int64(), "shard": pa.int64(), "grams": pa.binary()}
_GRAM_COUNT_FIELDS = _GRAM_FIELDS | {
    "length": pa.int64(),
    "tokens": pa.binary(),
    "counts": pa.binary(),
}
_STATS_FIELDS = {name: pa.int64() for name in ("kinds", "total", "least")}

COUNTS_SCHEMA = pa.schema(
    _GRAM_COUNT_FIELDS | _STATS_FIELDS | {"seen": pa.list_(pa.int64())}
)
WEIGHTS_SCHEMA = pa.schema(_GRAM_FIELDS | {"weights": pa.binary()})
_LOWER_ORDER_SCHEMA = pa.schema(_GRAM_COUNT_FIELDS | {"lower": pa.binary()})
_ESTIMATES_SCHEMA = WEIGHTS_SCHEMA.append(pa.field("probabilities", pa.binary()))


@dataclass(frozen=True)
class NgramCounts:
    """Stored counts of n-grams of length ``order``, one row per language and shard.

    Rows follow :data:`COUNTS_SCHEMA`. The n-grams are partitioned into ``waves`` by their
    second-to-last token, which an n-gram shares with its context and with its longer suffixes. Each
    wave can therefore be processed independently and its storage released.
    """

    order: int
    shards: int
    waves: list[DataFrame]


def count_by_shard(
    grams: np.ndarray, n_shards: int, counts: np.ndarray | None = None
) -> Iterator[dict]:
    """Count n-grams and yield one row per shard, sharding by suffix (by token for unigrams)."""
    grams, inverse = distinct_grams(grams)
    counts = np.bincount(inverse, counts).astype(np.int64)
    for shard, idx in positions_by_label(
        hash_grams(grams[: max(len(grams) - 1, 1)]) % n_shards
    ):
        yield pack_grams(grams.take(idx, axis=1)) | {
            "shard": shard,
            "counts": pack(counts[idx]),
            "kinds": len(idx),
            "total": counts[idx].sum(),
            "least": grams[0, idx].min(),
            "seen": np.bincount(np.minimum(counts[idx], 5), minlength=6),
        }


def merge_counts(partial_counts: DataFrame, n_shards: int) -> DataFrame:
    """Merge partial counts from :func:`count_by_shard` into one row per language and shard."""

    def sum_counts(rows: pa.Table) -> Iterator[dict]:
        return count_by_shard(
            unpack_all_grams(rows), n_shards, unpack_all(rows["counts"], np.int64)
        )

    return by_shard(
        partial_counts.select(*_GRAM_COUNT_FIELDS), sum_counts, COUNTS_SCHEMA
    )


def estimate_weights(
    counts: NgramCounts, model_shards: int, release_wave: Callable[[int], None]
) -> Iterator[DataFrame]:
    """Yield :data:`WEIGHTS_SCHEMA` DataFrames for all n-gram orders, sharded by last two tokens.

    An n-gram can have two weights, one as an event and one as a context. A text must be padded with
    ``order - 1`` :data:`START` tokens and end in :data:`END`; the last padding token counts as a
    position. A language's vocabulary is its observed tokens plus the unknown token.

    Each DataFrame is valid only until the next one is requested. ``release_wave`` is called with
    the index of each wave once its counts are no longer needed.
    """
    estimator = _WeightEstimator(counts.order, counts.shards, model_shards)
    levels = _counts_by_order(reduce(DataFrame.union, counts.waves), counts)
    apply_fn = by_shard if levels[2:] else by_row
    partial_counts = apply_fn(
        levels[:2][-1], partial(_count_unigrams, counts.shards), COUNTS_SCHEMA
    )
    with ExitStack() as stack:
        with saved_for_now(merge_counts(partial_counts, counts.shards)) as unigrams:
            stats = _compute_discount_stats(reduce(DataFrame.union, levels, unigrams))
            stats = stack.enter_context(saved_for_now(stats))
            unigrams = lookup_join(
                unigrams.select(*_GRAM_COUNT_FIELDS), stats, ["lang", "length"]
            )
            unigrams = stack.enter_context(
                saved_for_now(by_row(unigrams, estimator.singles, _ESTIMATES_SCHEMA))
            )
        for wave_idx, wave in enumerate(counts.waves):
            with ExitStack() as wave_stack:
                estimates = [unigrams]
                for level in _counts_by_order(wave, counts):
                    level = _join_lower_order(level, estimates[-1], counts.shards)
                    level = lookup_join(level, stats, ["lang", "length"])
                    level = by_shard(level, estimator.longer, _ESTIMATES_SCHEMA)
                    estimates.append(wave_stack.enter_context(saved_for_now(level)))
                release_wave(wave_idx)
                weights = reduce(
                    DataFrame.union, estimates[1:] if wave_idx else estimates
                )
                yield weights.select(WEIGHTS_SCHEMA.names).dropna()


def _counts_by_order(highest_order: DataFrame, counts: NgramCounts) -> list[DataFrame]:
    """Return counts for orders 2 and up. Only the stored order has a single row per shard."""
    levels = [highest_order]
    count_fn = partial(_count_suffixes, counts.shards)
    while len(levels) < counts.order - 1:
        levels.insert(
            0, (by_shard if levels[1:] else by_row)(levels[0], count_fn, COUNTS_SCHEMA)
        )
    return levels


def _count_suffixes(n_shards: int, rows: pa.Table) -> Iterator[dict]:
    """Compute continuation counts: the number of distinct tokens that precede each suffix."""
    return count_by_shard(unpack_all_grams(rows)[:-1], n_shards)


def _count_unigrams(n_shards: int, rows: pa.Table) -> Iterator[dict]:
    """Compute unigram continuation counts. ``rows`` must share no final bigram with other rows."""
    bigrams, _ = distinct_grams(unpack_all_grams(rows)[:2])
    return count_by_shard(bigrams[:1], n_shards)


def _compute_discount_stats(counts: DataFrame) -> DataFrame:
    """Estimate the ``discounts`` for counts of 1, 2 and 3+ per language and n-gram order.

    An undefined or out-of-range estimate falls back to half of that count. ``total`` and ``spared``
    sum the counts and discounts of all n-grams; for unigrams these are the empty context's totals.
    ``usual`` is the backoff weight of a context seen once; ``usual_above`` is the next order's.
    """
    hist = {k: F.sum(col("seen")[k]) for k in range(1, 5)}
    ratio = try_divide(hist[1], hist[1] + 2 * hist[2])
    discounts = []
    for k in range(1, 4):
        estimate = k - (k + 1) * ratio * try_divide(hist[k + 1], hist[k])
        discounts.append(
            when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)
        )
    (d1, d2, d3_plus), n_types = discounts, F.sum("kinds")
    stats = counts.groupBy("lang", "length").agg(
        array(discounts).alias("discounts"),
        F.sum("total").alias("total"),
        (d1 * hist[1] + d2 * hist[2] + d3_plus * (n_types - hist[1] - hist[2])).alias(
            "spared"
        ),
        F.min("least").alias("least"),
        n_types.alias("kinds"),
        rint(ln(d1) * WEIGHT_PER_NAT).cast("int").alias("usual"),
    )
    window = Window.partitionBy("lang").orderBy("length")
    return stats.withColumn("usual_above", lead("usual", default=0).over(window))


def _join_lower_order(
    level: DataFrame, lower_order: DataFrame, n_shards: int
) -> DataFrame:
    """Join each n-gram to the probability of its suffix, then reshard by context."""

    def join_shard(rows: pa.Table) -> Iterator[dict]:
        higher, lower = (
            rows.filter(rows[name].is_valid()) for name in ("counts", "probabilities")
        )
        grams = unpack_all_grams(higher)
        counts = unpack_all(higher["counts"], np.int64)
        suffixes = pa.array(unpack_hashes(lower["grams"].to_pylist()))
        suffix_idx = pc.index_in(hash_grams(grams[:-1]), suffixes).to_numpy()
        suffix_probs = unpack_all(lower["probabilities"], np.float32)[suffix_idx]
        for shard, idx in positions_by_label(hash_grams(grams[1:]) % n_shards):
            values = {
                "shard": shard,
                "counts": pack(counts[idx]),
                "lower": pack(suffix_probs[idx]),
            }
            yield pack_grams(grams.take(idx, axis=1)) | values

    lower_probs = lower_order.drop("weights").dropna()
    rows = level.select(*_GRAM_COUNT_FIELDS).unionByName(
        lower_probs, allowMissingColumns=True
    )
    return by_shard(rows, join_shard, _LOWER_ORDER_SCHEMA)


@dataclass(frozen=True)
class _WeightEstimator:
    """Computes ``weights`` rows for the model and ``probabilities`` rows for the next order."""

    order: int
    count_shards: int
    model_shards: int

    def singles(self, rows: pa.Table) -> Iterator[dict]:
        grams, counts, discounts = _unpack_with_discounts(rows)
        n_types, total, min_token, discount_sum = (
            rows[c][0].as_py() for c in (*_STATS_FIELDS, "spared")
        )
        uniform_prob = 1 / (n_types + 1)
        yield from self._events(
            rows, grams, counts - discounts, discount_sum * uniform_prob, total
        )
        if min_token in grams:
            # The unknown-token weight applies at every non-padding position, so replicate it to
            # every shard.
            backoff = _quantize_weights(np.log([discount_sum / total * uniform_prob]))
            (empty_gram_row,) = self._weights(grams[:0, :1], backoff)
            yield from (
                empty_gram_row | {"shard": shard} for shard in range(self.model_shards)
            )
            yield from self._weights(np.int64([[START]]), -backoff)

    def longer(self, rows: pa.Table) -> Iterator[dict]:
        grams, counts, discounts = _unpack_with_discounts(rows)
        contexts, inverse = distinct_grams(grams[1:])
        total = np.bincount(inverse, counts)
        discount_sum = np.bincount(inverse, discounts)
        backoff_counts = discount_sum[inverse] * unpack_all(rows["lower"], np.float32)
        yield from self._events(
            rows, grams, counts - discounts, backoff_counts, total[inverse]
        )
        # Padding is the only context that is never an event, so it has no default to subtract.
        residual = _quantize_weights(np.log(discount_sum / total)) - rows["usual"][
            0
        ].as_py() * (contexts[0] != START)
        yield from self._weights(contexts[:, residual != 0], residual[residual != 0])

    def _events(
        self,
        rows: pa.Table,
        grams: np.ndarray,
        discounted: np.ndarray,
        backoff_counts,
        total,
    ) -> Iterator[dict]:
        context_weight = rows["usual_above"][0].as_py() * (grams[0] != END)
        yield from self._weights(
            grams,
            _quantize_weights(np.log1p(discounted / backoff_counts)) + context_weight,
        )
        if len(grams) < self.order:
            hashes = hash_grams(grams)
            probs = ((discounted + backoff_counts) / total).astype(np.float32)
            yield from shard_hashes(
                hashes, hashes % self.count_shards, probabilities=probs
            )

    def _weights(self, grams: np.ndarray, weights: np.ndarray) -> Iterator[dict]:
        suffixes = suffix_hashes(grams)
        weights = weights.astype(np.int32)
        return shard_hashes(
            suffixes[-1], suffixes[:3][-1] % self.model_shards, weights=weights
        )


def _quantize_weights(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * WEIGHT_PER_NAT).astype(np.int64)


def _unpack_with_discounts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack n-grams, counts and discounts from rows joined with their discount statistics."""
    counts = unpack_all(rows["counts"], np.int64)
    discounts = rows["discounts"][0].as_py()
    return unpack_all_grams(rows), counts, np.take(discounts, np.minimum(counts, 3) - 1)
