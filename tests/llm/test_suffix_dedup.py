import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import loser_tree, queries
from orderlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    apply_random_edits,
    generate_text,
)


def brute_force_dedup(texts: list[str | None], length: int) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every byte window."""
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[i : i + length] for t in encoded for i in range(len(t) - length + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(spark, rows, length: int, **options) -> None:
    docs_df = create_documents_df(spark, rows, removed=1, key="own", _key=2)
    results = remove_repeated_bytes(docs_df, length, **options).collect()
    assert Counter((row.doc_id, row.text) for row in results) == Counter(rows)
    assert {(row.key, row["_key"]) for row in results} <= {("own", 2)}
    actual = [(list(map(tuple, row.removed)), row.kept_bytes) for row in results]
    assert actual == brute_force_dedup([row.text for row in results], length)


@pytest.mark.parametrize("crowded_above", [200_000, 3])
def test_handles_duplicates_edge_cases_and_periodic_text(spark, crowded_above):
    rng = random.Random(1)
    base_text = generate_text(1, 400)
    passage = generate_text(2, 60)
    boundary_text = "".join(rng.choices("abcdefgh", k=399))
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            apply_random_edits(base_text, num_edits, num_edits)
            for num_edits in range(12)
        ),
        *(
            f"{generate_text(n, 30)} {passage} {generate_text(-n - 99, n)}"
            for n in range(100, 140)
        ),
        *(f"{sep}{boundary_text[:200]}{sep}{boundary_text[200:]}{sep}" for sep in "12"),
        *(
            "a" * 200,
            "b" * 201,
            "c" * 50_000,
            "<" + "c" * 200 + ">",
            "xyz" * 900,
            "é" * 101,
        ),
        generate_text(3, 20_000) + generate_text(3, 50),
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 200, crowded_above=crowded_above
    )


@pytest.mark.parametrize("length", [1, 13])
def test_handles_dense_repeats_with_null_and_duplicate_ids(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(40)] + [
        "q",
        "é",
    ]
    rows = [(rng.choice([None, 1, 2, n]), text) for n, text in enumerate(texts)]
    assert_matches_brute_force(spark, rows + rows[:2], length)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 200)


def test_query_matches_brute_force(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents").collect()
    expected = set()
    for row, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([row.text for row in docs], 200)
    ):
        size = len(row.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add((row.doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert (
        set(map(tuple, queries.repeated_byte_strings(spark, sample_dir).collect()))
        == expected
    )


def merge_with_loser_tree(runs: list[list[bytes]]) -> list[tuple]:
    encoded_runs = [
        [(*code, None) for code in loser_tree.front_code(sorted(run))] for run in runs
    ]
    return [entry[:2] for entry in loser_tree.merge_runs(encoded_runs)]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=8), max_size=9
    )
)
def test_merge_returns_sorted_strings_and_lcp_array(runs):
    sorted_strings = sorted(string for run in runs for string in run)
    lcps = [
        len(os.path.commonprefix(pair))
        for pair in zip([b"", *sorted_strings], sorted_strings)
    ]
    assert merge_with_loser_tree(runs) == list(zip(lcps, sorted_strings))


def test_merge_does_not_recompare_known_prefixes(monkeypatch):
    runs = [
        sorted(b"p" * 100 + generate_text(9 * r + n, 2).encode() for n in range(9))
        for r in range(13)
    ]
    encoded_runs = [
        [(*code, None) for code in loser_tree.front_code(run)] for run in runs
    ]
    original_common_prefix = loser_tree.common_prefix
    bytes_compared = []

    def common_prefix_spy(left: bytes, right: bytes, known_lcp: int) -> int:
        bytes_compared.append(
            original_common_prefix(left, right, known_lcp) - known_lcp
        )
        return known_lcp + bytes_compared[-1]

    monkeypatch.setattr(loser_tree, "common_prefix", common_prefix_spy)
    merged_lcp_sum = sum(lcp for lcp, _, _ in loser_tree.merge_runs(encoded_runs))
    assert sum(bytes_compared) == merged_lcp_sum - sum(
        lcp for run in encoded_runs for lcp, _, _ in run
    )
