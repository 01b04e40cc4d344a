"""Word splitting, hashing and shingling for text batches. Words are split on ASCII whitespace."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from orderlake.llm.arrays import (
    bounded_slices,
    combine_hashes,
    get_binary_buffers,
    mix64,
    sizes_to_offsets,
    python_values,
    slide,
)

WHITE_SPACE = b" \t\n\v\f\r"

# Hashing makes many passes over the data, so use chunks that fit in the CPU cache.
_CHUNK_BYTES = 2**17
_CHUNK_WORDS = 2**14


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into a flat, dictionary-encoded array of words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        words = words.filter(~is_empty)
        offsets = offsets - np.flatnonzero(is_empty).searchsorted(offsets)
    return words.dictionary_encode(), offsets


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    distinct_words = python_values(words.dictionary.cast(pa.large_binary()))
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return hashes[words.indices.to_numpy()]


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each shingle of ``width`` consecutive words."""
    count = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:count]
    for shift in range(1, width):
        hashes = combine_hashes(
            hashes ^ (hashes >> 32), word_hashes[shift : shift + count]
        )
    return mix64(hashes)


def hash_windows(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash sliding windows in O(log ``width``) passes. Values differ from :func:`hash_shingles`."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix64(combine_hashes(left, right))

    starts = range(0, max(len(word_hashes) - width + 1, 1), _CHUNK_WORDS)
    chunks = (word_hashes[start : start + _CHUNK_WORDS + width - 1] for start in starts)
    return np.concat([slide(chunk, width, combine) for chunk in chunks])


def hash_words_ignore_case(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, ignoring ASCII case, and per-text offsets.

    Words are read directly from the buffer in 8-byte blocks to avoid allocating strings.
    """
    chunks = bounded_slices(texts, _CHUNK_BYTES) or [slice(0, 0)]
    hashes, counts = zip(*(_hash_chunk_ignore_case(texts[chunk]) for chunk in chunks))
    return np.concat(hashes), sizes_to_offsets(np.concat(counts))


def _hash_chunk_ignore_case(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, text_offsets = get_binary_buffers(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(in_word[1:] & in_word[:-1])
    is_boundary[text_offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    sizes = np.flatnonzero(in_word & is_boundary[1:]) + 1 - starts
    blocks = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        remaining = remaining.view(np.uint64)
        return mix64(
            combine_hashes(
                remaining, blocks[positions] << 64 - 8 * np.minimum(remaining, 8)
            )
        )

    hashes = hash_blocks(starts, sizes)
    long_words = np.flatnonzero(sizes > 8)
    block_counts = (sizes[long_words] - 1) // 8
    word_ids = np.repeat(long_words, block_counts)
    first_blocks = sizes_to_offsets(block_counts)[:-1]
    byte_offsets = 8 * (
        np.arange(1, len(word_ids) + 1) - np.repeat(first_blocks, block_counts)
    )
    hashes[long_words] += np.add.reduceat(
        hash_blocks(starts[word_ids] + byte_offsets, sizes[word_ids] - byte_offsets),
        first_blocks,
    )
    return hashes, np.diff(starts.searchsorted(text_offsets))
