"""Collinear chaining of seed matches, and word alignment along a chain.

A *match* ``(x, y)`` is a seed shared by one document at word ``x`` and another at word ``y``.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np

Match = tuple[int, int]

# An alignment extends past edits if matching words in this window (+1 each) offset the edit cost.
LOOKAHEAD = 20
_CHANGE_COST = 0.5
_SHIFT_COST = 1
# Score of a matching pair, indexed by its distance in each text from the previous pair.
_STEP_SCORES = [
    [
        1 - _CHANGE_COST * (min(x, y) - 1) - _SHIFT_COST * abs(x - y)
        for y in range(LOOKAHEAD + 1)
    ]
    for x in range(LOOKAHEAD + 1)
]
# An extension may temporarily fall this many matching words short, as later ones can compensate.
_CREDIT = 8
_SHORT_GAP = 12
_LONGEST_GAP = 2000

# Cache paths because alignments through the same span of repeated words produce the same edits.
_PATH_CACHE: dict[tuple[int, bytes], list[Match]] = {}
_PATH_CACHE_SIZE = 2**12


class Alignment(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    equal_words: int

    @property
    def identity(self) -> float:
        return self.equal_words / max(
            self.end - self.start, self.source_end - self.source_start
        )


def find_chains(matches: Sequence[Match], gap_cost: float) -> list[list[Match]]:
    """Split matches into collinear chains, best-scoring first.

    Each match scores 1, and each word between two matches, in either document, costs ``gap_cost``.
    Since that cost is a difference of ``x + y``, the best predecessor is a prefix maximum over
    ``y`` among the matches with smaller ``x``, which a Fenwick tree finds in logarithmic time.
    """
    if len(matches) == 1:
        return [list(matches)]
    matches = sorted(set(matches), key=lambda match: (match[0], -match[1]))
    ranks = {y: rank for rank, y in enumerate(sorted({y for _, y in matches}))}
    tree = [(-math.inf, -1)] * (len(ranks) + 1)
    scores, parents = [], []
    for index, (x, y) in enumerate(matches):
        offset = gap_cost * (x + y)
        best, node = (offset, -1), ranks[y]
        while node:
            if tree[node] > best:
                best = tree[node]
            node &= node - 1
        scores.append(best[0] - offset + 1)
        parents.append(best[1])
        entry, node = (best[0] + 1, index), ranks[y] + 1
        while node < len(tree) and entry > tree[node]:
            tree[node] = entry
            node += node & -node

    chains, unassigned = [], set(range(len(matches)))
    for index in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while index in unassigned:
            unassigned.remove(index)
            chain.append(matches[index])
            index = parents[index]
        if chain:
            chains.append(chain[::-1])
    return chains


def align_chain(
    words: np.ndarray,
    source: np.ndarray,
    chain: Sequence[Match],
    min_identity: float,
    min_words: int,
) -> list[Alignment]:
    """Return the alignments along a chain whose identity is at least ``min_identity``.

    Each seed is extended in both directions over matching words and small edits. Adjacent
    alignments are merged if the gap between them is short, or if half of its words can be aligned.
    """
    max_length = math.ceil(len(source) / min_identity) if min_identity else len(words)
    window = words[max(chain[0][0] - max_length, 0) : chain[-1][0] + max_length]
    if not _has_enough_overlap(window, source, min_identity, min_words):
        return []
    alignments = []
    for x, y in chain:
        previous = alignments[-1] if alignments else None
        if previous and x < previous.end:
            continue
        if words[x] != source[y]:
            continue
        alignment = _align_around(words, source, x, y, min_identity)
        merged = previous and _merge_alignments(words, source, previous, alignment)
        if merged and merged.identity >= min_identity:
            alignments[-1] = merged
        else:
            alignments.append(alignment)
    extended = (
        _extend_to_min_words(words, source, alignment, min_identity, min_words)
        for alignment in alignments
    )
    return [
        _extend_noisy_ends(words, source, alignment, min_identity)
        for alignment in extended
    ]


def may_extend_past_edits(words: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return a mask of row pairs where matches offset the leading edits on some alignment path."""
    candidates = _has_enough_prefix_overlap(words, source)
    left = words[candidates].T.copy()
    right = source[candidates].T.copy()
    if not (count := left.shape[1]):
        return candidates
    # The DP table of _best_path_dense, vectorized over all pairs, in units of substitution cost.
    match_score = np.uint8(1 / _CHANGE_COST)
    indel_cost = np.uint8(_SHIFT_COST / _CHANGE_COST)
    row = np.zeros((LOOKAHEAD + 1, count), np.uint8)
    breaks_even = np.zeros(count, bool)
    penalties = indel_cost * np.arange(LOOKAHEAD + 1, dtype=np.uint8)[:, None]
    for x, word in enumerate(left, 1):
        gain = (word == right).view(np.uint8) * (match_score + 1) + (2 * indel_cost - 1)
        for y, best in enumerate(np.maximum(row[:-1] + gain, row[1:])):
            np.maximum(best, row[y], out=row[y + 1])
        breaks_even |= (row >= penalties + penalties[x]).any(axis=0)
    candidates[candidates] = breaks_even
    return candidates


def _has_enough_prefix_overlap(words: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Return a mask of row pairs where some prefix shares enough words to offset its edit cost."""
    left, right = (array.astype(np.uint16).T.copy() for array in (words, source))
    shared = np.zeros(left.shape, bool)
    has_overlap = np.zeros(len(words), bool)
    stride = math.ceil(1 + 1 / _CHANGE_COST)
    for required, start in enumerate(range(0, len(right), stride), 1):
        for word in right[start : start + stride]:
            shared |= left == word
        has_overlap |= (
            shared[: start + stride].view(np.uint8).sum(axis=0, dtype=np.uint8)
            >= required
        )
    return has_overlap


def may_contain_passages(
    windows: Iterable[np.ndarray],
    sources: np.ndarray,
    offsets: np.ndarray,
    min_identity: float,
    min_words: int,
) -> np.ndarray:
    """Return a mask of sources with a span that shares enough words with the corresponding window.

    This prefilter accepts the source of every true passage and rejects most chance matches.
    Word ids must be below 2**16.
    """
    sizes = np.diff(offsets)
    row_by_word = np.full(2**16, -1, np.int32)
    last_seen_rows = np.empty(len(sources), np.int32)
    for row, (words, (start, end)) in enumerate(
        zip(windows, pairwise(offsets.tolist()))
    ):
        row_by_word[words] = row
        last_seen_rows[start:end] = row_by_word[sources[start:end]]
    rows = np.arange(len(sizes), dtype=np.int32)
    gains = (last_seen_rows == rows.repeat(sizes)) - float(min_identity)
    # Insert a penalty before each source so the previous source's surplus cannot carry over.
    surplus = np.insert(gains, offsets[:-1], -np.roll(sizes, 1)).cumsum()
    valid = np.zeros(len(surplus), bool)
    valid[min_words:] = (
        surplus[min_words:] - np.minimum.accumulate(surplus[:-min_words]) > -1e-3
    )
    return np.logical_or.reduceat(valid, offsets[:-1] + rows) | (sizes < min_words)


def _has_enough_overlap(
    words: np.ndarray, source: np.ndarray, min_identity: float, min_words: int
) -> bool:
    """Check whether a span of at least ``min_words`` reaches ``min_identity``, ignoring word order.

    This is a necessary condition for a passage.
    """
    in_source = np.zeros(2**16, bool)
    in_source.put(source.astype(np.uint16), True)
    surplus = np.arange(len(words) + 1) * -float(min_identity)
    surplus[1:] += in_source.take(words.astype(np.uint16)).cumsum()
    return bool(
        (
            surplus[min_words:] - np.minimum.accumulate(surplus[:-min_words]) > -1e-6
        ).any()
    )


def _extend_noisy_ends(
    words: np.ndarray, source: np.ndarray, alignment: Alignment, min_identity: float
) -> Alignment:
    """Extend both ends past substitutions to matching words, as far as the edit rate allows."""
    start, end, source_start, source_end, matched = alignment
    limit = math.ceil(LOOKAHEAD * (1 - alignment.identity) / alignment.identity)
    if not limit:
        return alignment
    backward = _find_matching_pairs(
        words[:start][::-1][:limit], source[:source_start][::-1][:limit]
    )
    forward = _find_matching_pairs(words[end:][:limit], source[source_end:][:limit])
    x, _, before = max(pair for pair in backward if pair[0] == pair[1])
    u, _, after = max(pair for pair in forward if pair[0] == pair[1])
    extended = Alignment(
        start - x, end + u, source_start - x, source_end + u, before + matched + after
    )
    return extended if extended.identity >= min_identity else alignment


def _extend_to_min_words(
    words: np.ndarray,
    source: np.ndarray,
    alignment: Alignment,
    min_identity: float,
    min_words: int,
) -> Alignment:
    """Extend an alignment to ``min_words`` if edits clustered at its ends cut it short.

    Words beyond the ends can match by chance, so alignments with fewer edits get a tighter limit.
    """
    start, end, source_start, source_end, matched = alignment
    limit = min(2 * (max(end - start, source_end - source_start) - matched), LOOKAHEAD)
    if not min_words / 2 <= end - start < min_words:
        return alignment
    backward = _find_matching_pairs(
        words[:start][::-1][:limit], source[:source_start][::-1][:limit]
    )
    forward = _find_matching_pairs(words[end:][:limit], source[source_end:][:limit])
    candidates = (
        Alignment(
            start - x,
            end + u,
            source_start - y,
            source_end + v,
            before + matched + after,
        )
        for x, y, before in backward
        for u, v, after in forward
        if x + end - start + u >= min_words
    )
    best = max(candidates, key=lambda candidate: candidate.identity, default=alignment)
    return best if best.identity >= min_identity else alignment


def _find_matching_pairs(
    words: np.ndarray, source: np.ndarray
) -> list[tuple[int, int, int]]:
    """Return ``(x, y, LCS length)`` at the origin and just after each matching pair."""
    pairs, min_tails = [(0, 0, 0)], []
    for x, row in groupby(_match_positions(words[:, None] == source), itemgetter(0)):
        row_pairs = [(x + 1, y + 1, 1 + bisect_left(min_tails, y)) for _, y in row]
        for _, source_end, length in reversed(row_pairs):
            min_tails[length - 1 : length] = [source_end - 1]
        pairs += row_pairs
    return pairs


def _match_positions(match_matrix: np.ndarray) -> list[Match]:
    x, y = match_matrix.nonzero()
    return list(zip(x.tolist(), y.tolist()))


def _align_around(
    words: np.ndarray, source: np.ndarray, x: int, y: int, min_identity: float
) -> Alignment:
    """Return the longest alignment through a seed match that meets ``min_identity`` overall."""
    forward = _extend(words[x:], source[y:], min_identity, _CREDIT)
    max_deficit = _CREDIT + max(surplus for *_, surplus in forward)
    backward = _extend(words[:x][::-1], source[:y][::-1], min_identity, max_deficit)
    best = None
    for left, source_left, matched_left, surplus_left in reversed(backward):
        for right, source_right, matched_right, surplus_right in reversed(forward):
            if best and left + right <= best.end - best.start:
                break
            if surplus_left + surplus_right >= 0:
                source_span = y - source_left, y + source_right
                best = Alignment(
                    x - left, x + right, *source_span, matched_left + matched_right
                )
    return best


def _extend(
    words: np.ndarray, source: np.ndarray, min_identity: float, max_deficit: float
) -> list[tuple[int, int, int, float]]:
    """Align two sequences from their starts.

    For each run of matching words, return its end in both sequences, the cumulative match count,
    and the surplus of matches over what ``min_identity`` requires.
    """
    run_ends, x, y, matched, path = [], 0, 0, 0, [(0, 0)]
    while path:
        for u, v in path:
            if u >= x and v >= y:
                run_length = _common_prefix_length(words[u:], source[v:])
                x, y, matched = u + run_length, v + run_length, matched + run_length
                run_ends.append((x, y, matched, matched - min_identity * max(x, y)))
        if run_ends[-1][-1] < -max_deficit:
            break
        window, source_window = words[x : x + LOOKAHEAD], source[y : y + LOOKAHEAD]
        path = [(x + dx, y + dy) for dx, dy in _align_past_edits(window, source_window)]
    return run_ends


def _align_past_edits(words: np.ndarray, source: np.ndarray) -> list[Match]:
    """Return the matching pairs on the best path, up to where they offset the preceding edits."""
    left, right = words.tolist(), source.tolist()
    for x, y in (1, 1), (0, 1), (1, 0):
        if len(probe := left[x : x + 3]) == 3 and probe == right[y : y + 3]:
            return [(x, y)]
    if set(left).isdisjoint(right):
        return []
    match_matrix = words[:, None] == source
    if (cache_key := (len(words), match_matrix.tobytes())) not in _PATH_CACHE:
        if len(_PATH_CACHE) == _PATH_CACHE_SIZE:
            _PATH_CACHE.clear()
        _PATH_CACHE[cache_key] = _find_break_even_path(match_matrix)
    return _PATH_CACHE[cache_key]


def _find_break_even_path(match_matrix: np.ndarray) -> list[Match]:
    if not _may_break_even(pairs := _match_positions(match_matrix)):
        return []
    path = (
        _best_path_sparse(pairs)
        if len(pairs) <= LOOKAHEAD
        else _best_path_dense(match_matrix)
    )
    prefix_length = next(
        (count for count, (score, _) in enumerate(path, 1) if score >= 0), 0
    )
    return [pair for _, pair in path[:prefix_length]]


def _may_break_even(pairs: list[Match]) -> bool:
    """Check whether any pair could reach a non-negative score.

    This upper bound assumes the longest increasing subsequence up to a pair needs no extra indels.
    """
    min_tails = []
    for x, y in pairs:
        prior_matches = bisect_left(min_tails, y)
        min_tails[prior_matches : prior_matches + 1] = [y]
        if _STEP_SCORES[x + 1][y + 1] + prior_matches * (1 + _CHANGE_COST) >= 0:
            return True
    return False


def _best_path_sparse(pairs: list[Match]) -> list[tuple[float, Match]]:
    """Return the matching pairs on the highest-scoring path, each with its cumulative score."""
    paths = [(0, -1, -1, [])]
    for x, y in pairs:
        best_score, best_prefix = -math.inf, []
        for score, u, v, path in paths:
            if u < x and v < y:
                score += _STEP_SCORES[x - u][y - v]
                if score > best_score or (score == best_score and path > best_prefix):
                    best_score, best_prefix = score, path
        paths.append((best_score, x, y, [*best_prefix, (best_score, (x, y))]))
    return max(paths)[-1]


def _best_path_dense(match_matrix: np.ndarray) -> list[tuple[float, Match]]:
    """Return a highest-scoring path using a dense DP table.

    This is faster than ``_best_path_sparse`` when repeated words produce many matching pairs.
    """
    gains = np.where(match_matrix, 1 + 2 * _SHIFT_COST, 2 * _SHIFT_COST - _CHANGE_COST)
    # Subtract the indel cost for every word afterwards, so that each row is a running maximum.
    table = np.zeros((len(match_matrix) + 1, width := match_matrix.shape[1] + 1))
    for diagonal, above, row, gain in zip(
        table[:, :-1], table[:, 1:], table[1:, 1:], gains
    ):
        np.maximum.accumulate(np.maximum(diagonal + gain, above), out=row)
    scores = table - _SHIFT_COST * np.add.outer(*map(np.arange, table.shape))
    path, (x, y) = [], divmod(
        scores.size - 1 - int(scores.ravel()[::-1].argmax()), width
    )
    while x and y:
        if (current := table.item(x, y)) == table.item(x - 1, y):
            x -= 1
        elif current == table.item(x, y - 1):
            y -= 1
        else:
            x, y = x - 1, y - 1
            if match_matrix.item(x, y):
                path.append((scores.item(x + 1, y + 1), (x, y)))
    return path[::-1]


def _common_prefix_length(words: np.ndarray, source: np.ndarray) -> int:
    size = min(len(words), len(source))
    for start in range(0, size, 1024):
        end = min(start + 1024, size)
        mismatches = words[start:end] != source[start:end]
        if mismatches[first := int(mismatches.argmax())]:
            return start + first
    return size


def _merge_alignments(
    words: np.ndarray, source: np.ndarray, first: Alignment, second: Alignment
) -> Alignment | None:
    gaps = second.start - first.end, second.source_start - first.source_end
    if min(gaps) < 0 or max(gaps) > _LONGEST_GAP:
        return None
    gap_matches = _lcs_length(
        words[first.end : second.start].tolist(),
        source[first.source_end : second.source_start].tolist(),
    )
    if max(gaps) > max(_SHORT_GAP, 2 * gap_matches):
        return None
    equal_words = first.equal_words + gap_matches + second.equal_words
    return Alignment(
        first.start, second.end, first.source_start, second.source_end, equal_words
    )


def _lcs_length(first: list[int], second: list[int]) -> int:
    """Return the length of the longest common subsequence (LCS), using bit-parallel DP."""
    position_masks = defaultdict(int)
    for position, word in enumerate(first):
        position_masks[word] |= 1 << position
    row = full_mask = 2 ** len(first) - 1
    for word in second:
        match_bits = row & position_masks[word]
        row = ((row + match_bits) | (row - match_bits)) & full_mask
    return len(first) - row.bit_count()
