"""Winnowing: sparse sampling that selects the same positions in identical content.

The k-mer with the minimum hash in each window is its *anchor*, or minimizer. Identical windows have
their anchors at the same offset, and adjacent windows usually share one (Schleimer et al., 2003).
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import run_starts, slide

# Process windows in chunks that fit in the CPU cache.
_CHUNK_SIZE = 2**15


class Anchors(NamedTuple):
    """Each anchor's row, hash and position, and the start offsets of its first and last windows."""

    row: np.ndarray
    hash: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_anchors(
    values: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    hash_kmers: Callable[[np.ndarray], np.ndarray],
) -> Anchors:
    """Return the anchors of all windows of ``window_size`` values that fit within a single row.

    ``hash_kmers`` must return an unsigned 64-bit hash for every k-mer in a slice of values.
    """
    window_count = len(values) - window_size + 1
    if window_count < 1:
        return Anchors(*np.zeros((len(Anchors._fields), 0), np.int64))
    indices = np.arange(_CHUNK_SIZE + window_size, dtype=np.uint64)
    index_mask = np.uint64(2 ** len(indices).bit_length() - 1)
    chunk_anchors = []
    for chunk_start in range(0, window_count, _CHUNK_SIZE):
        chunk = values[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1]
        hashes = hash_kmers(chunk)
        sort_keys = (hashes & ~index_mask) | indices[: len(hashes)]
        minima = slide(sort_keys, window_size - len(chunk) + len(hashes), np.minimum)
        starts = run_starts(minima)
        anchor_idx = (minima[starts] & index_mask).astype(np.int64)
        chunk_anchors.append(
            (
                hashes[anchor_idx].view(np.int64),
                chunk_start + anchor_idx,
                chunk_start + starts,
            )
        )

    hashes, position, first = map(np.concatenate, zip(*chunk_anchors))
    hashes, position, first = np.stack([hashes, position, first])[
        :, run_starts(position)
    ]
    row = offsets.searchsorted(position, "right") - 1
    last = np.minimum(
        np.append(first[1:], window_count) - 1, offsets[row + 1] - window_size
    )
    first = np.maximum(first, offsets[row])
    relative_positions = np.stack([position, first, last]) - offsets[row]
    return Anchors(
        *(column[first <= last] for column in (row, hashes, *relative_positions))
    )
