import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import jaccard_join, queries
from orderlake.llm.divide_skip import divide_skip, jaccard_links
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    compute_connected_components,
    generate_text,
)


def brute_force_dedup(texts: dict[int, str | None], percent: int = 75) -> set[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, 1)) if words else []
        shingles[doc_id] = {hash(tuple(words[i : i + 5])) for i in starts}
    links = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if (overlap := len(shingles[a] & shingles[b]))
        and 100 * overlap >= percent * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    component_ids = compute_connected_components(shingles, links)
    degrees = Counter(node for link in links for node in link)
    return {
        (n, len(shingles[n]), component_ids[n], degrees[n], n == component_ids[n])
        for n in shingles
    }


def collect_results(result_df) -> set[tuple]:
    columns = "doc_id", "n_shingles", "component_id", "n_links", "kept"
    return set(map(tuple, result_df.select(*columns).collect()))


@pytest.mark.parametrize(
    "block_shingles, percent", [(400_000, 75), (6000, 75), (6000, 50)]
)
def test_links_and_components_match_brute_force(
    spark, monkeypatch, block_shingles, percent
):
    monkeypatch.setattr(jaccard_join, "_SHINGLES_PER_BLOCK", block_shingles)
    base_text = generate_text(1, 150)
    edit_chain = [generate_text(2, 120)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("Two  WORDS", "É", "é", "a a a a a", "a " * 500),
        *(apply_random_edits(base_text, n % 7, n) for n in range(150)),
        *(f"{base_text} {generate_text(1000 + n, 3 * n)}" for n in range(40)),
        *(generate_text(3, 4 + size) for size in (74, 75, 100, 134)),
        *(generate_text(4, 30_000), generate_text(4, 29_000)),
        *edit_chain,
    ]
    random.Random(0).shuffle(texts)
    docs_df = create_documents_df(spark, enumerate(texts), n_links="x", digest=1, key=2)
    result_df = jaccard_join.find_near_duplicates(docs_df, percent / 100)
    assert collect_results(result_df) == brute_force_dedup(
        dict(enumerate(texts)), percent
    )
    assert result_df.select("digest", "key").distinct().collect() == [(1, 2)]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 104)
    docs_df = create_documents_df(
        spark, [(7, text), (7, text), (None, f"{text} more"), (7, "other")]
    )
    assert collect_results(jaccard_join.find_near_duplicates(docs_df)) == {
        (7, 100, 7, 2, True),
        (7, 100, 7, 2, False),
        (None, 101, 7, 2, False),
        (7, 1, 7, 0, True),
    }
    assert (
        jaccard_join.find_near_duplicates(create_documents_df(spark, [])).collect()
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )
    assert collect_results(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force_dedup(texts)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.sets(st.integers(0, 11), min_size=1).map(sorted), st.integers(1, 4)
        )
    ),
    st.lists(st.integers(-2, 14), min_size=12, max_size=12).map(sorted),
)
def test_divide_skip_matches_brute_force_counts(posting_lists, min_overlaps):
    totals = [
        sum(weight for ids, weight in posting_lists if n in ids) for n in range(12)
    ]
    expected = [n for n in range(12) if 0 < min_overlaps[n] <= totals[n]]
    assert list(divide_skip(posting_lists, min_overlaps)) == expected


@pytest.mark.parametrize("seed", range(5))
def test_jaccard_links_match_brute_force_on_dense_blocks(seed):
    rng = np.random.default_rng(seed)
    arrays = [np.flatnonzero(rng.random(40) < rng.uniform(0.5, 1)) for _ in range(90)]
    sets = [set(shingles) for shingles in arrays]
    expected = [
        [4 * len(a & b) >= 3 * len(a | b) for b in sets[30:]] for a in sets[:30]
    ]
    assert jaccard_links(arrays[:30], arrays[30:], Fraction(3, 4)).tolist() == expected
