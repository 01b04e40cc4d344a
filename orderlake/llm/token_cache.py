"""Text tokenization backed by a per-word cache of token ids."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderlake.llm.arrays import to_binary_array, get_binary_buffers

TOKEN_DTYPE = np.dtype("<u4")


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


class TokenCache:
    """Cache of token ids that encodes a word only on a miss. Cache state never affects results.

    When broadcast, it lives as long as the Python worker and is reused across tasks. When full, it
    evicts the most recently added half of its entries, since frequent words tend to appear early.
    """

    def __init__(
        self, encode_words: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, words: pa.DictionaryArray, offsets: np.ndarray) -> pa.Array:
        """Return each text's token ids, packed as :data:`TOKEN_DTYPE` into one binary value."""
        ids_by_word = self._ids_of(words.dictionary.cast(pa.binary()))
        data, byte_offsets = get_binary_buffers(ids_by_word.take(words.indices))
        return to_binary_array(data, byte_offsets[offsets])

    def _ids_of(self, unique_words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._ids.nbytes > self._max_bytes and len(
            self._words
        ):
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_indices = pc.index_in(self._words, unique_words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(unique_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = unique_words.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)
