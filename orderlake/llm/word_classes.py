"""Tokenizer for the quality model. Words map to 64-bit hashes, so no vocabulary is needed.

Tokens are case-insensitive, except that all-caps words get a distinct token. Trailing punctuation
is a separate token. Consecutive repeats of a word also emit a repeat-count token; without it, a
page repeating one common word would score as more fluent than prose.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import get_binary_buffers, sizes_to_offsets
from orderlake.llm.kneser_ney import END, START
from orderlake.llm.words import hash_words, split_words

_MAX_REPEAT_LENGTH = 6
_MAX_PUNCTUATION_LENGTH = 3

_FIRST_REPEAT_TOKEN = END + 1
_FIRST_PUNCTUATION_TOKEN = _FIRST_REPEAT_TOKEN + _MAX_REPEAT_LENGTH

_PUNCTUATION_INDEX = np.array(
    [string.punctuation.find(chr(byte)) for byte in range(256)]
)


def tokenize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of tokens and the per-text offsets into it."""
    tokens, token_indices, offsets = _index_tokens(texts)
    return tokens[token_indices], offsets


def extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct tokens, the n-grams of the START/END-padded texts, and per-text offsets.

    Each n-gram is a column of indices into the distinct tokens, with its last token in row 0.
    Frequent tokens get small indices for better compression.
    """
    tokens, token_indices, offsets = _index_tokens(texts)
    boundaries = np.stack([offsets[:-1], offsets[1:]], axis=1).ravel()
    padded = np.insert(token_indices, boundaries, np.tile([START, END], len(texts)))
    offsets = sizes_to_offsets(np.diff(offsets) + 2)
    counts = np.bincount(padded)
    by_frequency = np.argsort(-counts)[: np.count_nonzero(counts)]
    ranks = np.empty(len(counts), np.int32)
    ranks[by_frequency] = np.arange(len(by_frequency))
    ngrams = np.empty((order, len(padded)), np.int32)
    ngrams[0] = ranks.take(padded)
    for lag in range(1, order):
        ngrams[lag, 1:] = ngrams[lag - 1, :-1]
        ngrams[lag, offsets[:-1]] = ngrams[0, 0]
    return tokens[by_frequency], ngrams, offsets


def _index_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenize and dictionary-encode texts into (distinct tokens, indices, per-text offsets).

    Reserved tokens (empty, START, END and the repeat counts) have an index equal to their value.
    """
    words, offsets = split_words(texts)
    word_ids = words.indices.to_numpy()
    slots = _tokenize_words(words.dictionary)
    encoded = pc.dictionary_encode(
        np.append(np.arange(_FIRST_PUNCTUATION_TOKEN), slots)
    )
    slots = (
        encoded.indices.to_numpy()[_FIRST_PUNCTUATION_TOKEN:]
        .reshape(slots.shape)
        .take(word_ids, axis=0)
    )
    repeats = np.flatnonzero(word_ids[1:] == word_ids[:-1]) + 1
    repeats = repeats[~np.isin(repeats, offsets)]
    run_ids = repeats - np.arange(len(repeats))
    run_positions = np.arange(len(repeats)) - run_ids.searchsorted(run_ids)
    slots[repeats, 0] = _FIRST_REPEAT_TOKEN + np.minimum(
        run_positions, _MAX_REPEAT_LENGTH - 1
    )
    filled_slots = np.flatnonzero(slots.ravel() != 0)
    offsets = filled_slots.searchsorted(offsets * slots.shape[1])
    return encoded.dictionary.to_numpy(), slots.take(filled_slots), offsets


def _tokenize_words(words: pa.Array) -> np.ndarray:
    """Return three token slots per word (repeat placeholder, stem, punctuation), 0 if empty."""
    stems = pc.ascii_rtrim(words, string.punctuation)
    stem_lengths = pc.utf8_length(stems).to_numpy()
    is_all_caps = pc.and_(pc.utf8_is_upper(stems), pa.array(stem_lengths > 1))
    normalised = pc.if_else(is_all_caps, stems, pc.utf8_lower(stems))
    stem_tokens = hash_words(normalised.dictionary_encode()).view(np.int64) * (
        stem_lengths > 0
    )

    data, offsets = get_binary_buffers(words)
    punct_lengths = np.minimum(
        np.diff(offsets) - pc.binary_length(stems).to_numpy(), _MAX_PUNCTUATION_LENGTH
    )
    punct_tokens = (
        _FIRST_PUNCTUATION_TOKEN
        + _PUNCTUATION_INDEX[data[offsets[1:] - 1]] * _MAX_PUNCTUATION_LENGTH
        + punct_lengths
        - 1
    )
    return np.stack(
        [0 * stem_tokens, stem_tokens, punct_tokens * (punct_lengths > 0)], axis=1
    )
