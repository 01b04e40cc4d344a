import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import chaining, forks, occurrences, passage_dedup, queries
from orderlake.llm.arrays import lexicographic_argsort, sizes_to_offsets
from orderlake.llm.chaining import align_chain, find_chains
from orderlake.llm.forks import ForkSearch, iter_candidate_pairs
from orderlake.llm.passage_dedup import find_repeated_passages, remove_repeated_passages
from orderlake.llm.words import hash_words_ignore_case, hash_windows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_copies_with_seed_collisions,
    create_documents_df,
    apply_random_edits,
    make_single_run_copies,
    generate_text,
)


def test_removes_later_occurrences_and_preserves_other_text(spark):
    passage = generate_text(1, 50)
    long_passage = generate_text(2, 200)
    short_passage = generate_text(3, 49)
    texts = {
        1: f"{generate_text(10, 80)} {passage} {generate_text(11, 80)} {long_passage} {generate_text(12, 20)} {short_passage}",
        2: f"{generate_text(13, 7)}\n{passage.replace(' ', '  ').replace('k', 'K')}\n{generate_text(14, 9)}",
        3: f"{generate_text(15, 30)} {short_passage}",
        4: f"{long_passage} {generate_text(16, 40)} {passage}",
        5: f"{passage} {generate_text(17, 80)} {long_passage}",
        6: f"{generate_text(18, 60)} {generate_text(19, 25)} {generate_text(18, 60)}",
        7: generate_text(20, 40_000),
        8: generate_text(20, 40_000),
        **dict(enumerate(EDGE_CASE_TEXTS, 100)),
    }
    docs_df = create_documents_df(spark, texts.items(), source="own", key=3, removed=4)
    rows = {row.doc_id: row for row in remove_repeated_passages(docs_df).collect()}

    assert {n: row.text for n, row in rows.items()} == texts | {
        2: f"{generate_text(13, 7)}\n{generate_text(14, 9)}",
        4: f"{generate_text(16, 40)} ",
        5: f"{generate_text(17, 80)} ",
        6: f"{generate_text(18, 60)} {generate_text(19, 25)} ",
        8: "",
    }
    assert (rows[2].removed, rows[2].n_removed_words, rows[2].source_id) == (
        [(7, 57)],
        50,
        1,
    )
    assert {n for n, row in rows.items() if row.is_source} >= {1, 6, 7}
    assert (rows[3].is_source, rows[3].source, rows[3].key) == (False, "own", 3)


def test_aligns_edited_and_high_frequency_passages(spark):
    rows = []
    for n in range(40):
        passage = generate_text(n, 150)
        rows.append(
            (n, f"{generate_text(100 + n, 60)} {passage} {generate_text(200 + n, 60)}")
        )
        edited = apply_random_edits(passage, 12, n)
        rows.append(
            (
                100 + n,
                f"{generate_text(300 + n, 30)} {edited} {generate_text(400 + n, 30)}",
            )
        )
    rows += [
        (n, f"{generate_text(n, 10)} {generate_text(999, 55)} end{n}")
        for n in range(1000, 1700)
    ]
    results = find_repeated_passages(create_documents_df(spark, rows)).collect()

    fuzzy_rows = [row for row in results if row.doc_id < 1000]
    assert {(row.doc_id, row.source_id) for row in fuzzy_rows} == {
        (100 + n, n) for n in range(40)
    }
    assert sum(row.end - row.start for row in fuzzy_rows) > 0.95 * 40 * 150
    assert all(
        row.start >= 29 and row.equal_words < row.end - row.start for row in fuzzy_rows
    )

    frequent_rows = [row for row in results if row.doc_id >= 1000]
    assert {row.doc_id for row in frequent_rows if row.source_id == 1000} == set(
        range(1001, 1700)
    )
    assert len(frequent_rows) < 6 * 700


def test_finds_duplicate_composed_of_two_frequent_lines(spark):
    lines = generate_text(1, 30), generate_text(2, 30)
    texts = {
        n: f"{generate_text(100 + n, 40)} {lines[n % 2]} {generate_text(200 + n, 40)}"
        for n in range(30)
    }
    texts |= {
        n: f"{generate_text(100 + n, 40)} {' '.join(lines)} {generate_text(200 + n, 40)}"
        for n in (10, 20)
    }
    results = find_repeated_passages(
        create_documents_df(spark, texts.items())
    ).collect()
    assert list(map(tuple, results)) == [(20, 10, 40, 100, 40, 100, 60)]


def test_periodic_text_does_not_emit_one_match_per_period(spark):
    rows = [(n, f"start{n} {'ping pong ' * 200}end{n}") for n in range(3)]
    texts_df = spark.createDataFrame(rows, "key long, text string")
    results = passage_dedup._exact_passages(
        texts_df, passage_dedup.PassageSearchConfig()
    ).collect()
    self_matches = [(n, n, 3, 401, 1, 399, 398) for n in range(3)]
    first_doc_matches = [(n, 0, 1, 52, 1, 52, 51) for n in (1, 2)]
    assert sorted(results) == sorted(self_matches + first_doc_matches)


def test_near_duplicates_are_compared_once_regardless_of_shared_seed_count():
    search = ForkSearch(min_words=50, min_identity=0.75, seed_words=3, reach=64)
    count = 60
    words = np.tile(np.arange(2, 133, dtype=np.uint8), (count, 1))
    seeds = np.ones(count, np.uint64)
    next_words = np.arange(count, dtype=np.uint64) % 7
    blocks = search._rejoining(
        seeds, next_words, words, words[:, :48], np.ones(count, bool)
    )
    pairs = [
        pair
        for later, earlier in blocks
        for pair in zip(earlier.tolist(), later.tolist())
    ]
    assert sorted(pairs) == [
        (a, b) for a, b in combinations(range(count), 2) if (b - a) % 7
    ]


def test_forks_are_paired_across_blocks(monkeypatch):
    monkeypatch.setattr(forks, "_FORKS_AT_ONCE", 7)
    search = ForkSearch(50, 0.75, 3, 64)
    fork_ids = np.arange(60, dtype=np.uint64)
    words = np.tile(np.arange(2, 133, dtype=np.uint8), (60, 1))
    seeds = fork_ids % 4 << 40
    is_query = fork_ids % 3 > 0
    blocks = search._rejoining(seeds, fork_ids % 5, words, words[:, :48], is_query)
    pairs = [
        pair
        for later, earlier in blocks
        for pair in zip(earlier.tolist(), later.tolist())
    ]
    diverging = (
        (a, b)
        for a, b in combinations(range(60), 2)
        if (b - a) % 4 == 0 and (b - a) % 5
    )
    assert sorted(pairs) == [(a, b) for a, b in diverging if is_query[b]]


def test_exact_search_scans_only_candidates_and_fork_search_joins_once(
    spark, monkeypatch
):
    rows = [
        (
            n,
            f"{generate_text(n, 60)} {generate_text(99, 50 if n in (3, 8) else 49)} end{n}",
        )
        for n in range(12)
    ]
    original_exact_passages = passage_dedup._exact_passages
    scanned_keys = []

    def exact_passages_spy(texts_df, config):
        scanned_keys.extend(row.key for row in texts_df.collect())
        return original_exact_passages(texts_df, config)

    monkeypatch.setattr(passage_dedup, "_exact_passages", exact_passages_spy)
    monkeypatch.setattr(forks, "join_few", join_spy := Mock(wraps=forks.join_few))
    results = find_repeated_passages(create_documents_df(spark, rows)).collect()
    assert list(map(tuple, results)) == [(8, 3, 60, 110, 60, 110, 50)]
    assert (sorted(scanned_keys), join_spy.call_count) == ([3, 8], 1)


def test_only_nontrivial_matches_fall_back_to_per_pair_chaining(monkeypatch):
    trivial = [[(5, 9)], [(0, 0), (16, 16), (100, 59)]]
    nontrivial = [
        [(0, 9), (5, 2)],
        [(0, 0), (64, 64)],
        [(0, 0), (90, 90)],
        [(3, 1), (3, 8)],
    ]
    pairs = list(enumerate(trivial + nontrivial + trivial))
    anchors = occurrences.Links(
        *np.array([(9, x, n, y) for n, matches in pairs for x, y in matches]).T
    )
    monkeypatch.setattr(
        passage_dedup, "find_chains", find_chains_spy := Mock(wraps=find_chains)
    )
    results = passage_dedup._build_chains(
        anchors, passage_dedup.PassageSearchConfig()
    ).to_pylist()
    assert sorted(tuple(row.values()) for row in results) == sorted(
        (9, n, chain[0][1], chain[-1][1], np.array(chain, "<i4").tobytes())
        for n, matches in pairs
        for chain in find_chains(matches, 1 / 128)
    )
    assert find_chains_spy.call_count == len(nontrivial)


def test_source_prefilter_drops_spurious_matches_and_keeps_passages():
    rng = np.random.default_rng(0)
    words = np.arange(1, 200)
    sources = [rng.integers(1000, 2000, rng.integers(50, 140)) for _ in range(40)]
    for source in sources[::2]:
        source[-38:] = np.sort(rng.choice(words[:50], 38, replace=False))
    for source in sources[1::2]:
        source[:37] = words[:37]
    sources.append(words[:38])
    offsets = sizes_to_offsets(list(map(len, sources)))
    is_candidate = chaining.may_contain_passages(
        [words] * 41, np.concat(sources), offsets, 0.75, 50
    )
    assert is_candidate.tolist() == [True, False] * 20 + [True]


def test_pruning_bounds_keep_all_extensions_with_nonnegative_scores():
    rng = np.random.default_rng(0)
    words, source = rng.integers(
        0, rng.integers(2, 40, (1500, 1)), (2, 1500, chaining.LOOKAHEAD)
    )
    words[np.arange(chaining.LOOKAHEAD) < rng.integers(1, 14, (1500, 1))] = 99
    can_extend = []
    for match_matrix in words[:, :, None] == source[:, None, :]:
        scores = {(-1, -1): 0}
        for x, y in np.argwhere(match_matrix).tolist():
            steps = (
                (x - u, y - v, score)
                for (u, v), score in scores.items()
                if u < x and v < y
            )
            scores[x, y] = max(
                score + 1.5 - min(a, b) / 2 - abs(a - b) for a, b, score in steps
            )
        del scores[-1, -1]
        can_extend.append(any(score >= 0 for score in scores.values()))
        assert chaining._may_break_even(list(scores)) or not can_extend[-1]
    assert 100 < sum(can_extend) < 1400
    assert chaining.may_extend_past_edits(words, source).tolist() == can_extend


def test_vectorized_prefix_lcs_matches_scalar_lcs():
    left, right = np.random.default_rng(0).integers(0, 5, (2, 30, 21), np.uint8)
    assert forks._prefix_lcs_lengths(left, right).T.tolist() == [
        [
            chaining._lcs_length(left_column[:length], right_column)
            for length in range(31)
        ]
        for left_column, right_column in zip(left.T.tolist(), right.T.tolist())
    ]


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.booleans(), min_size=1, max_size=60), st.integers(1, 12))
def test_min_gap_selects_seeds_greedily_from_left(flags, gap):
    selected = [-gap]
    for i in np.flatnonzero(flags):
        if i - selected[-1] >= gap:
            selected.append(i)
    assert (
        np.flatnonzero(forks._enforce_min_gap(np.array(flags), gap)).tolist()
        == selected[1:]
    )


def test_hashes_differing_only_in_low_bits_are_grouped_separately():
    hashes = np.uint64([9, 8, 9, 10, 8, 2**63, 9])
    keys = np.int64([7, 7, 7, -2, -2, 4, 4])
    order, starts = occurrences._find_repeated_hashes(hashes, keys)
    assert (order.tolist(), starts.tolist()) == ([4, 1, 6, 0, 2], [0, 2])
    assert not any(map(len, occurrences._find_repeated_hashes(hashes[:1], keys[:1])))


def test_hashing_uses_bounded_memory_and_is_batch_independent():
    texts = pa.array([generate_text(n % 5, 500) for n in range(5)] * 200)
    tracemalloc.start()
    try:
        hashes, offsets = hash_words_ignore_case(texts)
        window_hashes = hash_windows(hashes, 50)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4 * hashes.nbytes
    assert offsets.tolist() == list(range(0, 500_001, 500))
    period_hashes = hash_windows(hash_words_ignore_case(texts[:6])[0], 50)[:2500]
    assert np.array_equal(window_hashes, np.tile(period_hashes, 200)[:-49])
    assert len(hash_windows(hash_words_ignore_case(texts[:0])[0], 50)) == 0


def test_lexicographic_argsort_matches_lexsort_across_value_ranges():
    rng = np.random.default_rng(0)
    values = [
        np.int64([-(2**63), -1, 0, 1, 2**40, 2**63 - 1]),
        np.uint64([0, 1, 2**63, 2**64 - 1]),
        np.int32([-(2**31), -5, 7, 2**31 - 1]),
        np.int64([9]),
        np.arange(-20, 20),
    ]
    for num_rows in 0, 1, 2, 1024, 5000:
        for num_columns in range(1, len(values) + 1):
            columns = [
                rng.choice(values[n], num_rows)
                for n in rng.permutation(len(values))[:num_columns]
            ]
            assert np.array_equal(
                lexicographic_argsort(*columns), np.lexsort(columns[::-1])
            )


def test_candidate_pairs_handle_sparse_fork_indices():
    blocks = iter_candidate_pairs(
        *map(np.array, ([40, 900], [0, 0], [3, 2], [7, 500, 900]))
    )
    assert [pair for block in blocks for pair in zip(*block)] == [
        (40, 7),
        (900, 7),
        (900, 500),
    ]


def test_finds_short_passages_down_to_min_identity(spark):
    rng, rows, expected = random.Random(0), [], {}
    for n in range(300):
        size = 50 + n % 11
        period = (4, 5, 6, 7, 10)[n % 5]
        words, interior = generate_text(n, size).split(), range(1, size - 1)
        edit_positions = (
            interior[period - 2 :: period]
            if n % 2
            else rng.sample(interior, size // period)
        )
        edited = " ".join(
            f"new{n}x{i}" if i in edit_positions else word
            for i, word in enumerate(words)
        )
        rows.append(
            (
                n,
                f"{generate_text(1000 + n, 30)} {' '.join(words)} {generate_text(2000 + n, 30)}",
            )
        )
        rows.append(
            (
                500 + n,
                f"{generate_text(3000 + n, 20)} {edited} {generate_text(4000 + n, 20)}",
            )
        )
        expected[500 + n] = n, size
    results = find_repeated_passages(create_documents_df(spark, rows)).collect()

    assert all(row.source_id == expected[row.doc_id][0] for row in results)
    assert all(row.equal_words >= 0.75 * (row.end - row.start) for row in results)
    fully_matched_ids = {
        r.doc_id
        for r in results
        if r.start <= 20 and r.end >= 20 + expected[r.doc_id][1]
    }
    assert fully_matched_ids == set(expected)


def test_finds_edited_copy_when_all_seeds_occur_in_other_documents(spark):
    texts, expected = make_copies_with_seed_collisions(110)
    results = find_repeated_passages(
        create_documents_df(spark, texts.items())
    ).collect()

    assert {(r.doc_id, r.source_id) for r in results} == {
        (n, expected[n][0]) for n in expected
    }
    fully_matched_ids = {
        r.doc_id
        for r in results
        if r.start <= 20 and r.end >= 20 + expected[r.doc_id][1]
    }
    assert fully_matched_ids == set(expected)


def test_repeated_passages_match_all_pairs_alignment(spark):
    texts = list(make_single_run_copies(21)[0].values())
    for n in range(500, 600):
        passage = generate_text(n, 50 + n % 30)
        fragments = [
            " ".join(passage.split()[i : i + 22]) for i in range(0, 50 + n % 30, 20)
        ]
        for body in (
            *fragments,
            passage,
            *fragments,
            apply_random_edits(passage, n % 20, n),
        ):
            texts.append(f"start{len(texts)} {body} end{len(texts)}")

    vocab = {}
    seed_index = defaultdict(list)
    expected_positions = defaultdict(set)
    encoded = [
        np.array([vocab.setdefault(w, len(vocab)) for w in t.split()]) for t in texts
    ]
    for n, words in enumerate(encoded):
        seeds = list(zip(words, words[1:], words[2:]))
        matches_by_source = defaultdict(list)
        for x, seed in enumerate(seeds):
            for source_id, y in seed_index[seed]:
                matches_by_source[source_id].append((x, y))
        for x, seed in enumerate(seeds):
            seed_index[seed].append((n, x))
        for source_id, matches in matches_by_source.items():
            for chain in find_chains(matches, 1 / 128):
                for alignment in align_chain(
                    words, encoded[source_id], chain, 0.75, 50
                ):
                    if alignment.end - alignment.start >= 50:
                        expected_positions[n].update(
                            range(alignment.start, alignment.end)
                        )

    actual_positions = defaultdict(set)
    for row in find_repeated_passages(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        actual_positions[row.doc_id].update(range(row.start, row.end))
    assert len(expected_positions) > 100
    assert actual_positions == expected_positions


def test_removes_entire_duplicate_when_closer_documents_match_partially(spark):
    head = generate_text(1, 60)
    tail = generate_text(2, 25)
    bodies = {n: (head, tail)[n % 2] for n in range(600)}
    bodies |= {300: f"{head} old {tail}", 600: f"{head} new {tail}"}
    rows = [(n, f"start{n} {text} end{n}") for n, text in bodies.items()]
    result = (
        remove_repeated_passages(create_documents_df(spark, rows))
        .filter("doc_id = 600")
        .first()
    )
    assert (result.text, result.removed) == ("start600 end600", [(1, 87)])


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 70)
    docs_df = create_documents_df(spark, [(None, text), (5, text), (5, text)])
    rows = remove_repeated_passages(docs_df).collect()
    actual = Counter((row.doc_id, row.text, row.source_id) for row in rows)
    assert actual == Counter([(5, text, None), (5, "", 5), (None, "", 5)])
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_query_removes_duplicate_windows_found_by_brute_force(spark, sample_dir):
    seen_windows = set()
    duplicate_positions = defaultdict(set)
    ids_with_overlap = set()
    for row in (
        queries.read_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ):
        words = row.text.encode().lower().split()
        for i in range(len(words)):
            long_window = tuple(words[i : i + 50])
            short_window = tuple(words[i : i + 10])
            if len(long_window) == 50 and long_window in seen_windows:
                duplicate_positions[row.doc_id].update(range(i, i + 50))
            if len(short_window) == 10 and short_window in seen_windows:
                ids_with_overlap.add(row.doc_id)
            seen_windows.update([long_window, short_window])

    for row in queries.repeated_passages(spark, sample_dir).collect():
        removed_positions = {i for start, end in row.removed for i in range(start, end)}
        assert duplicate_positions[row.doc_id] <= removed_positions
        assert row.doc_id in ids_with_overlap or not removed_positions


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.sets(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=25)
)
def test_first_chain_has_optimal_score(matches):
    def step_score(previous, current) -> float:
        return 1 - (sum(current) - sum(previous)) / 8

    best_scores = {}
    for match in sorted(matches):
        predecessors = [m for m in best_scores if m[0] < match[0] and m[1] < match[1]]
        best_scores[match] = max(
            [1, *(best_scores[m] + step_score(m, match) for m in predecessors)]
        )

    chains = find_chains(list(matches), 1 / 8)
    assert 1 + sum(step_score(*pair) for pair in pairwise(chains[0])) == max(
        best_scores.values()
    )
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    assert all(
        a[0] < b[0] and a[1] < b[1] for chain in chains for a, b in pairwise(chain)
    )
