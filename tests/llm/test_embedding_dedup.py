import math
from collections import Counter

import numpy as np

from orderlake.llm import linking
from orderlake.llm.embedding_dedup import find_similar_embeddings
from tests.llm.corpora import compute_connected_components


def run_embedding_dedup(spark, rows, element_type="double", **options) -> list[tuple]:
    vectors = spark.createDataFrame(
        list(rows), f"vec_id long, embedding array<{element_type}>"
    )
    result_df = find_similar_embeddings(
        vectors.selectExpr("*", "1 AS payload", "2 AS kept"), **options
    )
    return list(
        map(
            tuple,
            result_df.select("vec_id", "n_links", "component_id", "kept").collect(),
        )
    )


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (normalized @ normalized.T >= 0.9) & ~np.eye(
        len(normalized), dtype=bool
    )
    component_ids = compute_connected_components(
        range(len(normalized)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), component_ids[n], component_ids[n] == n)
        for n in component_ids
    ]


def test_recall_of_pairs_just_above_the_threshold(spark):
    rng = np.random.default_rng(1)
    base, noise = rng.normal(size=(2, 3000, 64))
    noise -= base * ((base * noise).sum(1) / (base * base).sum(1))[:, None]
    base, noise = (m / np.linalg.norm(m, axis=1, keepdims=True) for m in (base, noise))
    cosine = np.where(np.arange(3000) < 2000, 0.901, 0.899)[:, None]
    vectors = np.concatenate([base, cosine * base + np.sqrt(1 - cosine**2) * noise])

    actual = sorted(run_embedding_dedup(spark, enumerate(vectors.tolist())))
    expected = brute_force_dedup(vectors)
    assert all(
        row[1] == 0 or row == expected_row
        for row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.95 * sum(row[1] for row in expected) > 0


def test_counts_each_edge_once_when_large_groups_are_tiled(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ITEMS", 64)
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + 0.3 * rng.normal(size=(300, 16))
    vectors = np.concatenate(
        [rng.normal(size=(100, 16)), cluster, cluster[:5].repeat(30, axis=0)]
    )
    actual = run_embedding_dedup(spark, enumerate(vectors.tolist()), cells=7, probes=4)
    assert sorted(actual) == brute_force_dedup(vectors)


def test_floats_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(3)
    basis = np.linalg.qr(rng.normal(size=(128, 128)))[0]
    # These pairs lie exactly on the threshold, so float32 rounding decides whether they match.
    pairs = np.concatenate(
        [basis[:64], 0.9 * basis[:64] + math.sqrt(0.19) * basis[64:]]
    )
    vectors = pairs.astype(np.float32).astype(np.float64)
    invalid_vectors = [None, [0.0], [1.0, None], [math.nan], [math.inf]]

    actual = run_embedding_dedup(
        spark, enumerate([*vectors.tolist(), *invalid_vectors]), "float", cells=1
    )
    expected = brute_force_dedup(vectors)
    assert 0 < sum(row[1] for row in expected) < len(expected)
    assert sorted(actual) == expected + [(n, 0, n, True) for n in range(128, 133)]


def test_handles_edge_case_vectors_ids_and_empty_table(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0]),
    ]
    rows += [
        (23, [1.0, 1.0, 0.0]),
        (24, [-1.0, 1.0]),
        (24, [-1.0, 1.0]),
        (None, [-2.0, 2.1]),
    ]
    expected = [(n, 0, n, True) for n in (*range(12), 22, 23)]
    expected += [(20, 1, 20, True), (21, 1, 20, False)]
    expected += [(24, 2, 24, True), (24, 2, 24, False), (None, 2, 24, False)]
    assert Counter(run_embedding_dedup(spark, rows)) == Counter(expected)
    assert run_embedding_dedup(spark, []) == []
