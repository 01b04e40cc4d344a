import math
import random
import string
import tracemalloc
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import avg, col, spark_partition_id, xxhash64

from orderlake.llm import quality, queries
from orderlake.llm.arrays import mix64, pack, unpack
from orderlake.llm.grams import (
    WeightTable,
    shard_hashes,
    hash_grams,
    pack_grams,
    pack_indexed_grams,
)
from orderlake.llm.kneser_ney import START
from orderlake.llm.word_classes import tokenize_texts
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

END_TOKEN_ID = START + 1
UNKNOWN_TOKEN_ID = -1


class ReferenceKneserNeyModel:
    """Reference implementation of interpolated modified Kneser-Ney over token tuples."""

    def __init__(self, texts: list[list[int]], order: int, vocab_size: int):
        self.order, self.uniform = order, 1 / vocab_size
        counts = Counter(ngram for tokens in texts for ngram in self.grams(tokens))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(order, 0, -1):
            count_freqs = Counter(counts.values())
            self.discounts[n] = [0]
            for k in (1, 2, 3):
                y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
                estimate = (
                    k - (k + 1) * y * count_freqs[k + 1] / count_freqs[k]
                    if count_freqs[k]
                    else 0
                )
                self.discounts[n].append(estimate if 0 < estimate < k else k / 2)
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, tokens: list[int]) -> list[tuple]:
        padded = [START] * (self.order - 1) + tokens + [END_TOKEN_ID]
        return [tuple(padded[i : i + self.order]) for i in range(len(tokens) + 1)]

    def probability(self, ngram: tuple) -> float:
        backoff_prob = self.probability(ngram[1:]) if len(ngram) > 1 else self.uniform
        if not (followers := self.followers[ngram[:-1]]):
            return backoff_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram[-1], 0)
        discount_mass = sum(discounts[min(freq, 3)] for freq in followers.values())
        return (count - discounts[min(count, 3)] + discount_mass * backoff_prob) / sum(
            followers.values()
        )


def generate_sentence(seed: int, num_words: int, language: int = 0) -> str:
    """Generate synthetic text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, 301)]
    return (
        " ".join(
            random.Random(seed).choices(
                generate_words(language, 300), weights, k=num_words
            )
        )
        + "."
    )


@pytest.mark.parametrize("order", [2, 4])
def test_sharded_losses_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(quality, "_INPUT_BYTES_PER_TASK", 3000)
    train_rows = [(n, generate_sentence(n, n % 90, n % 2), n % 2) for n in range(120)]
    held_out_texts = [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(generate_sentence(n, 50) for n in range(500, 520)),
    ]
    rows = train_rows + [
        (n, text, n % 3) for n, text in enumerate(held_out_texts, 1000)
    ]
    texts_df = spark.createDataFrame(rows, "key long, text string, lang long")
    model = quality.train_language_model(
        quality.count_ngrams(texts_df.filter("key < 999"), order)
    )
    scores = {row.key: row for row in quality.score_texts(texts_df, model).collect()}

    tokens = {
        key: tokenize_texts(pa.array([text]))[0].tolist() for key, text, _ in rows
    }
    train_tokens = [[tokens[n] for n in range(lang, 120, 2)] for lang in (0, 1)]
    vocabs = [
        {END_TOKEN_ID, UNKNOWN_TOKEN_ID}.union(*corpus) for corpus in train_tokens
    ]
    ref_models = [
        ReferenceKneserNeyModel(train_tokens[lang], order, len(vocabs[lang]))
        for lang in (0, 1)
    ]
    for key, _, lang in rows:
        assert scores[key].n_tokens == len(tokens[key])
        if lang == 2:
            assert scores[key].loss is None
            continue
        expected_loss = -sum(
            math.log(ref_models[lang].probability(g))
            for g in ref_models[lang].grams(tokens[key])
        )
        assert scores[key].loss == pytest.approx(expected_loss, abs=0.005)
    context = ref_models[0].grams(tokens[10])[3][:-1]
    assert sum(
        ref_models[0].probability((*context, n)) for n in vocabs[0]
    ) == pytest.approx(1)


def test_rejects_random_letters_in_low_resource_language(spark):
    # Both languages and the noise are synthetic and share the same word length distribution.
    rng = random.Random(0)

    def generate_random_words(count: int) -> list[str]:
        lengths = rng.choices(range(5, 11), k=count)
        return [
            "".join(rng.choices(string.ascii_lowercase, k=length)) for length in lengths
        ]

    large_vocab = generate_random_words(5000)
    small_vocab = generate_random_words(1500)
    weights = [1 / rank for rank in range(1, len(small_vocab) + 1)]
    rows = [
        (n, " ".join(rng.choices(large_vocab, k=1000)), "large") for n in range(200)
    ]
    rows += [
        (n, " ".join(rng.choices(small_vocab, weights, k=100)), "small")
        for n in range(200, 310)
    ]
    rows += [
        (n, " ".join(generate_random_words(300)), "small") for n in range(310, 320)
    ]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    scored_df = quality.score_quality(docs_df, docs_df.filter("doc_id < 300")).filter(
        "doc_id >= 300"
    )
    assert {row.doc_id for row in scored_df.collect() if row.kept} == set(
        range(300, 310)
    )


def test_ngram_count_checkpoints_are_deleted_before_scoring(spark, monkeypatch):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    columns = set()
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    original_score_texts = quality.score_texts

    def score_texts_spy(*args):
        for file in set(checkpoint_dir.rglob("*.parquet")) - existing_files:
            columns.update(pq.read_schema(file).names)
        return original_score_texts(*args)

    monkeypatch.setattr(quality, "score_texts", score_texts_spy)
    rows = [(n, generate_sentence(n, 40), "xx") for n in range(30)]
    docs_df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert quality.score_quality(docs_df, docs_df).count() == 30
    assert columns == {"key", "lang", "shard", "grams", "weights"}


def test_model_is_stored_once_and_groups_by_shard_without_shuffle(spark, capsys):
    rows = [(" ".join(f"word{n}x{i}" for i in range(100)), 0) for n in range(20)]
    texts_df = spark.createDataFrame(rows, "text string, lang long")
    tables_before = spark.sql("SHOW TABLES").collect()
    model = quality.train_language_model(quality.count_ngrams(texts_df, 2))

    num_unigrams = 20 * 100 + 1
    num_bigrams = 20 * 101
    num_empty_and_padding = model.shards + 2
    num_weights = sum(len(unpack(row.weights, "i4")) for row in model.table.collect())
    assert num_weights == num_unigrams + num_bigrams + num_empty_and_padding
    model.table.groupBy("shard").count().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_scoring_model_shard_uses_bounded_memory():
    count = 600_000
    ngrams = mix64(np.arange(2 * count, dtype=np.uint64)).view(np.int64).reshape(2, -1)
    weights = np.arange(count, dtype=np.int32)
    rows = list(shard_hashes(hash_grams(ngrams), weights % 6, weights=weights))
    posting = {"lang": 0, "origin": 0, "keys": b"", "counts": pack(np.int64([5000]))}
    rows.append(posting | {"weights": None} | pack_grams(ngrams[:, -5000:]))

    tracemalloc.start()
    try:
        ((*_, sums),) = quality._compute_partial_sums(iter(rows))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert unpack(sums, np.int64).tolist() == [sum(range(count - 5000, count))]
    assert peak_bytes < 30 * count


def test_each_partition_has_one_shard_and_bounded_row_size(spark, monkeypatch):
    monkeypatch.setattr(quality, "task_count", lambda *_: 11)
    monkeypatch.setattr(quality, "_GRAMS_AT_ONCE", 20)
    texts_df = spark.createDataFrame(
        [(generate_sentence(0, 3000), 0)], "text string, lang long"
    )
    model = quality.train_language_model(quality.count_ngrams(texts_df, 2))
    postings_df = spark.createDataFrame(
        [], quality.spark_schema(quality._POSTINGS_SCHEMA)
    )
    rows = quality._join_weights(postings_df, model, 11).withColumn(
        "task", spark_partition_id()
    )

    rows = rows.collect()
    assert sorted(task for task, _ in {(row.task, row.shard) for row in rows}) == list(
        range(11)
    )
    assert max(len(unpack(row.weights, "i4")) for row in rows) <= 20


def test_weight_table_sums_duplicates_and_returns_zero_for_unknown_hashes():
    hashes = np.int64([-(2**63), 2**63 - 1, 0, 7, 7, 7, *range(100, 200)])
    weights = np.arange(1, len(hashes) + 1, dtype=np.int32)
    table = WeightTable(list(shard_hashes(hashes, weights % 3, weights=weights)))
    lookup_keys = np.append(hashes, [-1, 8, 200, 2**62, 2**63 - 2])
    assert table.weights_of(lookup_keys).tolist() == [
        weights[hashes == key].sum() for key in lookup_keys
    ]


@pytest.mark.parametrize("kinds", [1, 255, 256, 70_000])
def test_pack_indexed_grams_matches_pack_grams(kinds):
    tokens = mix64(np.arange(kinds, dtype=np.uint64)).view(np.int64)
    token_indices = np.random.default_rng(0).integers(kinds, size=(3, 100_000))
    assert pack_indexed_grams(tokens, token_indices) == pack_grams(
        tokens[token_indices]
    )


def test_scoring_sizes_waves_and_partitions_to_input(spark, monkeypatch):
    rows = [(n, generate_sentence(n, 40), 0) for n in range(60)]
    texts_df = spark.createDataFrame(rows, "key long, text string, lang long")
    model = quality.train_language_model(quality.count_ngrams(texts_df, 2))
    partition_counts = []
    original_score_wave = quality._score_wave

    def score_wave_spy(wave_df, *args):
        partition_counts.append(wave_df.rdd.getNumPartitions())
        return original_score_wave(wave_df, *args)

    monkeypatch.setattr(quality, "_score_wave", score_wave_spy)
    single_wave_scores = sorted(
        quality.score_texts(texts_df.repartition(20), model).collect()
    )
    assert partition_counts == [spark.sparkContext.defaultParallelism]
    assert [row.key for row in single_wave_scores] == list(range(60))
    assert (
        sorted(quality.score_texts(texts_df, model, waves=2).collect())
        == single_wave_scores
    )


def test_accuracy_on_held_out_labels(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    is_held_out = xxhash64("doc_id") % 3 == 0
    scored_df = quality.score_quality(
        docs_df, quality.select_trusted_documents(labels_df.filter(~is_held_out))
    )
    eval_df = scored_df.join(
        labels_df.filter(is_held_out | (col("quality") == 0)), "doc_id"
    )
    keep_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1
    assert scored_df.select("lang", "threshold").distinct().count() == 4


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(n, generate_sentence(n, 80), None if n % 2 else "xx") for n in range(200)]
    cases = [
        (300, generate_sentence(300, 50_000), "xx", True),
        (301, generate_sentence(301, 80), None, True),
        (301, generate_sentence(301, 80), None, True),
        (None, generate_sentence(302, 80).upper().replace(" ", "!! "), "xx", False),
        (
            303,
            " ".join(
                word for word in generate_sentence(303, 9).split() for _ in range(15)
            ),
            "xx",
            False,
        ),
        (304, "NO!! MODEL!! HERE!!", "zz", True),
        *((305, text, "xx", False) for text in (None, "", " \n")),
    ]
    schema = "doc_id long, text string, lang string"
    docs_df = spark.createDataFrame(rows + [case[:3] for case in cases], schema)
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(200), 5, None, -1]], "doc_id int"
    )
    scored_df = quality.score_quality(
        docs_df.selectExpr("*", "1 AS kept", "2 AS loss"), trusted_df
    )
    result_df = scored_df.filter("doc_id IS NULL OR doc_id >= 300").filter("loss = 2")
    assert Counter(
        map(tuple, result_df[[*docs_df.columns, "kept"]].collect())
    ) == Counter(cases)
    assert quality.score_quality(docs_df.limit(0), trusted_df.limit(0)).collect() == []
