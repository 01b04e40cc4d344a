"""A static membership filter of about nine bits per key (Graf and Lemire, "Binary Fuse Filters").

Each key maps to one slot in each of three consecutive segments, and the slots are filled so that
their XOR is the key's fingerprint. There are no false negatives; the false positive rate is 1/256.
"""

import itertools
import math
from typing import NamedTuple

import numpy as np

from orderlake.llm.arrays import mix64


class FuseFilter(NamedTuple):
    seed: int
    segment_length: int
    fingerprints: bytes

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        table = np.frombuffer(self.fingerprints, np.uint8)
        slots, expected = _locate(keys, self.seed, self.segment_length, len(table))
        return np.bitwise_xor.reduce(table[slots], axis=1) == expected


def build_filter(keys: np.ndarray) -> FuseFilter:
    """Build a filter from 64-bit keys. Key order and duplicates do not affect the result."""
    keys = np.unique(keys)
    # Segment length and capacity follow the paper's formulas for a 3-wise filter.
    n_keys = max(len(keys), 2)
    segment_length = 2 ** min(int(math.log(n_keys, 3.33) + 2.25), 18)
    capacity = n_keys * max(1.125, 0.875 + 0.25 * math.log(1e6, n_keys))
    size = max(math.ceil(capacity / segment_length), 3) * segment_length
    for seed in itertools.count(1):
        slots, fingerprints = _locate(keys, seed, segment_length, size)
        layers = _peel(slots, size)
        if sum(len(idx) for idx, _ in layers) == len(keys):
            table = np.zeros(size, np.uint8)
            for idx, target in reversed(layers):
                table[target] = fingerprints[idx] ^ np.bitwise_xor.reduce(
                    table[slots[idx]], axis=1
                )
            return FuseFilter(seed, segment_length, table.tobytes())


def _locate(
    keys: np.ndarray, seed: int, length: int, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the three slot indices and the fingerprint of each key."""
    hashes = mix64(mix64(keys.view(np.uint64)) + np.uint64(seed))
    step = np.arange(3, dtype=np.uint64)
    segments = ((hashes >> 8) % (size // length - 2))[:, None] + step
    offsets = (mix64(hashes)[:, None] >> (21 * step)) % length
    return (segments * length + offsets).astype(np.int64), hashes.astype(np.uint8)


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys in singleton slots, returning ``(key indices, slots)`` per round."""
    degrees = np.bincount(slots.ravel(), minlength=size)
    index_sums = np.zeros(size, np.int64)
    np.add.at(index_sums, slots.ravel(), np.arange(len(slots)).repeat(3))
    layers = []
    singletons = np.flatnonzero(degrees == 1)
    while len(singletons):
        key_idx, first_idx = np.unique(index_sums[singletons], return_index=True)
        layers.append((key_idx, singletons[first_idx]))
        affected_slots = slots[key_idx].ravel()
        np.subtract.at(degrees, affected_slots, 1)
        np.subtract.at(index_sums, affected_slots, key_idx.repeat(3))
        singletons = affected_slots[degrees[affected_slots] == 1]
    return layers
