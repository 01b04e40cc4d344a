"""Exact Jaccard similarity join of two blocks of sets, by T-occurrence search in posting lists.

DivideSkip is from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches". Near-duplicates share most of their posting lists, so identical lists are deduplicated
and weighted by their count.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from fractions import Fraction
from heapq import heapify, heappop, heappush

import numpy as np

from orderlake.llm.arrays import run_starts, run_length_encode

# A posting list in ascending document order, and the number of query elements that share it.
WeightedList = tuple[list[int], int]

# The paper's coefficient for the fraction of the threshold allocated to long lists.
_PROBE_COST = 0.0085
_MIN_SETS_FOR_MAJORITY = 32


def divide_skip(
    posting_lists: Sequence[WeightedList], min_overlap: Sequence[int]
) -> Iterator[int]:
    """Yield the documents whose total posting list weight is at least ``min_overlap[document]``.

    ``min_overlap`` must be non-decreasing; documents for which it is not positive are skipped.
    The longest lists are probed by binary search. The rest are merged with a heap, skipping
    documents that cannot reach the required weight in them.
    """
    first_doc = bisect_left(min_overlap, 1)
    if not posting_lists or first_doc == len(min_overlap):
        return
    short_lists = sorted(posting_lists, key=lambda entry: len(entry[0]))
    max_long_weight = min_overlap[first_doc] / (
        _PROBE_COST * math.log2(len(short_lists[-1][0]) + 1) + 1
    )
    long_lists, long_weight = [], 0
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]

    heap = [
        (documents[0], list_index, 0)
        for list_index, (documents, _) in enumerate(short_lists)
    ]
    heapify(heap)
    while heap:
        document = heap[0][0]
        min_weight = min_overlap[max(document, first_doc)] - long_weight
        popped, weight = [], 0
        while heap and (
            heap[0][0] == document or weight + short_lists[heap[0][1]][1] < min_weight
        ):
            popped.append(heappop(heap))
            weight += short_lists[popped[-1][1]][1]
        if weight >= min_weight:
            if document >= first_doc and _passes_probes(
                document, long_lists, weight - min_weight
            ):
                yield document
            target = document + 1
        elif heap:
            target = heap[0][0]
        else:
            return
        for _, list_index, pos in popped:
            documents = short_lists[list_index][0]
            if (pos := bisect_left(documents, max(target, first_doc), pos)) < len(
                documents
            ):
                heappush(heap, (documents[pos], list_index, pos))


def jaccard_links(
    queries: Sequence[np.ndarray], indexed: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the non-empty set pairs with Jaccard similarity >= ``threshold``.

    In a large block of near-duplicates, most posting lists would contain most documents, so each
    set is replaced by its symmetric difference with the majority elements. This preserves all
    distances and shortens the lists. The required overlap drops accordingly, and none is required
    if both sets are close to the majority.
    """
    majority = _majority_elements(indexed)
    queries, query_excess = _diff_from_majority(majority, queries, threshold)
    indexed, indexed_excess = _diff_from_majority(majority, indexed, threshold)
    order = np.argsort(indexed_excess, kind="stable")
    scale = 2 * (threshold.numerator + threshold.denominator)
    min_overlap = -((query_excess[:, None] + indexed_excess[order]) // -scale)

    linked = min_overlap <= 0
    for query, posting_lists in enumerate(
        _posting_lists_by_query(queries, [indexed[n] for n in order])
    ):
        linked[query, list(divide_skip(posting_lists, min_overlap[query].tolist()))] = (
            True
        )
    return linked[:, np.argsort(order)]


def _passes_probes(document: int, long_lists: list[WeightedList], surplus: int) -> bool:
    for documents, weight in reversed(long_lists):
        pos = bisect_left(documents, document)
        if pos == len(documents) or documents[pos] != document:
            surplus -= weight
            if surplus < 0:
                return False
    return True


def _majority_elements(sets: Sequence[np.ndarray]) -> np.ndarray:
    if len(sets) < _MIN_SETS_FOR_MAJORITY:
        return sets[0][:0]
    elements, counts = run_length_encode(np.sort(np.concatenate(sets)))
    return elements[2 * counts > len(sets)]


def _diff_from_majority(
    majority: np.ndarray, sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[Sequence[np.ndarray], np.ndarray]:
    """Return each set's symmetric difference with ``majority`` and its required-overlap term.

    With threshold p/q, sets of sizes a and b are linked if (p + q) * overlap >= p * (a + b). Their
    differences, of sizes c and d, overlap by (a - c + b - d) / 2 less than the original sets.
    """
    sizes = np.array([len(elements) for elements in sets])
    if len(majority):
        sets = [
            np.setxor1d(elements, majority, assume_unique=True) for elements in sets
        ]
    p, q = threshold.as_integer_ratio()
    return sets, 2 * p * sizes - (p + q) * (
        sizes - [len(elements) for elements in sets]
    )


def _posting_lists_by_query(
    queries: Sequence[np.ndarray], indexed: Sequence[np.ndarray]
) -> list[list[WeightedList]]:
    sets = [*indexed, *queries]
    elements = np.concatenate(sets)
    order = np.argsort(elements, kind="stable")
    set_ids = np.repeat(np.arange(len(sets), dtype=np.int32), [len(s) for s in sets])[
        order
    ]
    starts = run_starts(elements[order])
    ends = np.append(starts, len(elements))[1:]
    on_both_sides = (set_ids[starts] < len(indexed)) & (
        set_ids[ends - 1] >= len(indexed)
    )

    raw = set_ids.tobytes()
    bounds = np.stack([starts, ends])[:, on_both_sides] * set_ids.itemsize
    weights = Counter([raw[start:end] for start, end in zip(*bounds.tolist())])
    by_query = [[] for _ in queries]
    for packed, weight in weights.items():
        postings = np.frombuffer(packed, set_ids.dtype).tolist()
        split = bisect_left(postings, len(indexed))
        entry = postings[:split], weight
        for query in postings[split:]:
            by_query[query - len(indexed)].append(entry)
    return by_query
