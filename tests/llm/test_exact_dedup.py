import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from orderlake.llm import exact_dedup, frames, queries
from orderlake.llm.exact_dedup import deduplicate_batch, find_exact_duplicates
from orderlake.llm.fuse_filter import build_filter
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text

COLUMNS = ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]


def brute_force_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text in rows:
        body = re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()
        groups[body].append((-len(text or ""), doc_id is None, doc_id))
    return Counter(
        (
            doc_id,
            min(members)[2],
            len(members),
            rank == 0,
            hashlib.sha256(body).hexdigest(),
        )
        for body, members in groups.items()
        for rank, (_, _, doc_id) in enumerate(sorted(members))
    )


@pytest.mark.parametrize("batches", [1, 3])
def test_matches_brute_force_for_any_batch_count(spark, monkeypatch, batches):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_FILTER", 10)
    texts = [generate_text(n % 200, 8).replace(" ", " \n"[: n % 3]) for n in range(500)]
    texts += [
        *EDGE_CASE_TEXTS * 2,
        "x ",
        "🙂 ",
        "  🙂",
        *["hot"] * 300,
        *[generate_text(1, 90_000)] * 2,
    ]
    rows = list(enumerate(texts))
    result_df = find_exact_duplicates(
        create_documents_df(spark, rows, kept="x", digest="own"), batches
    )
    assert Counter(
        map(tuple, result_df.select(COLUMNS).collect())
    ) == brute_force_dedup(rows)
    assert result_df.select("digest").distinct().collect() == [("own",)]


@pytest.mark.parametrize(
    "rows", [[], [(1, "a"), (1, "a"), (None, "a"), (1, "b"), (None, "b ")]]
)
def test_handles_duplicate_rows_null_ids_and_empty_table(spark, rows):
    actual = (
        find_exact_duplicates(create_documents_df(spark, rows))
        .select(COLUMNS)
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)


def test_hash_collisions_do_not_drop_distinct_documents(spark, monkeypatch):
    original_digests = exact_dedup._digests
    colliding_digest = lit("0" * 64)
    monkeypatch.setattr(
        exact_dedup,
        "_digests",
        lambda df: original_digests(df).withColumn("digest", colliding_digest),
    )
    result_df = find_exact_duplicates(create_documents_df(spark, enumerate("abcdef")))
    assert result_df.filter("kept AND group_size = 1").count() == 6


def test_shuffles_bodies_for_one_join_and_digests_once_by_key(
    spark, monkeypatch, capsys, as_if_huge
):
    original_write = frames.write_parquet

    def explain_and_write(df, path):
        df.explain("formatted")
        original_write(df, path)

    monkeypatch.setattr(frames, "write_parquet", explain_and_write)
    rows = list(
        enumerate([None, "", " ", "a b", "ab", "alone", *["hot"] * 100, "h o t"])
    )
    result_df = find_exact_duplicates(create_documents_df(spark, rows)).select(COLUMNS)
    result_df.explain("formatted")

    shuffle_pattern = r"\) Exchange\nInput.*?: (.*)\nArguments: hashpartitioning\((\w+)"
    shuffles = re.findall(shuffle_pattern, capsys.readouterr().out)
    assert (
        sum(bool(re.search("body#|expected#", columns)) for columns, _ in shuffles) == 2
    )
    assert [
        key for columns, key in shuffles if re.search("digest#|sha256#", columns)
    ] == ["key"]
    assert Counter(map(tuple, result_df.collect())) == brute_force_dedup(rows)


def test_batches_are_deduplicated_against_stored_snapshots(spark, tmp_path):
    batches = [
        (
            [(5, "a b"), (6, "ab"), (7, "c")],
            {(5, 5, True), (6, 5, False), (7, 7, True)},
        ),
        ([(1, "c "), (1, "c"), (None, "d")], {(1, 7, False), (None, None, True)}),
        (
            [(5, "d"), (8, "a\tb"), (9, None)],
            {(5, None, False), (8, 5, False), (9, 9, True)},
        ),
    ]
    paths = [str(tmp_path / f"snapshot{n}") for n in range(len(batches))]
    for n, (rows, expected) in enumerate(batches):
        result_df = deduplicate_batch(
            create_documents_df(spark, rows), paths[:n], paths[n]
        )
        assert (
            set(map(tuple, result_df.select("doc_id", "keep_id", "kept").collect()))
            == expected
        )


def test_query_matches_brute_force(spark, sample_dir):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.exact_copies(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_dedup(rows)


@pytest.mark.parametrize("count", [0, 1, 2, 3, 50, 1000, 300_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(count):
    samples = np.random.default_rng(count).integers(0, 2**62, count + 50_000)
    keys, absent_keys = np.split(samples, [count])
    fuse_filter = build_filter(np.tile(keys, 2))
    assert fuse_filter.may_contain(keys).all()
    assert fuse_filter.may_contain(absent_keys).mean() < 0.006
    assert len(fuse_filter.fingerprints) < 1.17 * count + 400
