"""Byte-level BPE tokenization as a tree reduction over a monoid.

Encodings form a monoid under ``join(encode(a), encode(b)) = encode(a + b)``, so text can be encoded
by joining the encodings of its halves. Joining relies on one invariant: a token sequence is the BPE
encoding of its bytes if and only if every adjacent pair is the encoding of that pair's bytes. This
holds because the first merge across a boundary would also be the best-ranked merge for those two
tokens in isolation. Only a window around the boundary therefore needs re-encoding, and it expands
until the pairs at both edges satisfy the invariant.
"""

import base64
import heapq
import struct
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from tokenizers import Regex, normalizers

from orderlake.llm.arrays import (
    to_binary_array,
    bounded_slices,
    get_binary_buffers,
    python_values,
    iter_releasing_memory,
)
from orderlake.llm.frames import broadcast_with_code, spread, text_or_empty
from orderlake.llm.token_cache import TOKEN_DTYPE, TokenCache
from orderlake.llm.words import WHITE_SPACE

# Pre-tokenization pattern used by byte-level vocabularies of the GPT-2 family.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table for the leading UTF-8 bytes of all whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*WHITE_SPACE, 0xC2, 0xE1, 0xE2, 0xE3])

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
_UNASSIGNED = "\uffff"

_LEAF_BYTES = 6
_LEAF_TOKENS = 4096
_MEMO_BYTES = 32
_MAX_MEMO_ENTRIES = 2**17

Tokens = tuple[int, ...]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, where each line has a base64 token, a space and its merge rank."""
    lines = (
        line.rpartition(b" ") for line in Path(path).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some byte")
    return ranks


def encode_texts(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize ``text`` and add ``ids``, packed as little-endian unsigned 32-bit integers.

    Each match of ``pattern`` is encoded separately, with no special tokens. Null or empty text
    produces no ids. Rows are processed independently, and large inputs are not shuffled.
    """
    encoder = TreeEncoder(read_ranks(ranks_path), pattern)
    broadcast_cache = broadcast_with_code(
        docs.sparkSession, TokenCache(encoder.encode_all)
    )
    split_on_words = pattern == SPLIT_PATTERN

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_releasing_memory(batches):
            for row_slice in bounded_slices(texts):
                yield broadcast_cache.value.encode(
                    *_split_segments(texts[row_slice], split_on_words)
                )

    return spread(docs).withColumn("ids", encode(text_or_empty()))


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` to bytes in ``decoded``. Null is treated as empty; unknown ids raise."""
    tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
    tokens_by_id = pa.array(
        [tokens.get(rank) for rank in range(max(tokens) + 1)], pa.large_binary()
    )
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokens_by_id)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in iter_releasing_memory(batches):
            for row_slice in bounded_slices(batch):
                sequences = (
                    np.frombuffer(ids, TOKEN_DTYPE)
                    for ids in python_values(batch[row_slice])
                )
                yield pa.array(
                    [_decode(ids, vocabulary.value) for ids in sequences], pa.binary()
                )

    return encoded.withColumn("decoded", decode(coalesce("ids", lit(b""))))


class TreeEncoder:
    """Divide-and-conquer BPE encoder for a vocabulary whose token ids are its merge ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._ranks = ranks
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._pattern = regex.compile(pattern)

    def encode_all(self, texts: pa.Array) -> pa.Array:
        encoded = []
        for text in python_values(texts):
            ids = []
            for match in self._split(text.decode(errors="surrogateescape")):
                piece = match.encode(errors="surrogateescape")
                ids += (
                    (self._ranks[piece],)
                    if piece in self._ranks
                    else self.encode(piece)
                )
            encoded.append(struct.pack(f"<{len(ids)}I", *ids))
        return pa.array(encoded, pa.binary())

    def encode(self, piece: bytes) -> Tokens:
        if len(piece) <= _LEAF_BYTES:
            return self._merge_short(piece)
        middle = len(piece) // 2
        return self.join(self.encode(piece[:middle]), self.encode(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right or self._holds(left[-1], right[0]):
            return left + right
        lookback = lookahead = 1
        while True:
            data = b"".join(
                [self._bytes[token] for token in left[-lookback:] + right[:lookahead]]
            )
            window = (
                self._merge_short(data)
                if len(data) <= _MEMO_BYTES
                else self.merge(data)
            )
            left_valid = lookback >= len(left) or self._holds(
                left[-lookback - 1], window[0]
            )
            right_valid = lookahead >= len(right) or self._holds(
                window[-1], right[lookahead]
            )
            if left_valid and right_valid:
                return left[:-lookback] + window + right[lookahead:]
            lookback *= 1 if left_valid else 2
            lookahead *= 1 if right_valid else 2

    def merge(self, data: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window, merging by lowest rank, then leftmost position."""
        ranks, size = self._ranks, len(data)
        token_end = list(range(1, size + 1))
        prev_start = list(range(-1, size))
        pairs = ((ranks.get(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] != middle or token_end[middle] != end:
                continue
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            if start and (rank := ranks.get(data[prev_start[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_start[start], start, end))
            if (
                end < size
                and (rank := ranks.get(data[start : token_end[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, token_end[end]))
        return tuple(
            [ranks[data[start:end]] for start, end in enumerate(token_end) if end]
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text, matching the Unicode version used by the tokenizer libraries.

        ``regex`` supports newer letters and digits than those libraries do. Python reports these as
        non-printable, and they are masked as unassigned code points to match the libraries.
        """
        if text.isascii() or text.isprintable():
            return self._pattern.findall(text)
        masked = "".join(map(self._masked, text))
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    @cached_property
    def _masked(self):
        strip_known_alnum = normalizers.Replace(
            Regex(_LETTER_OR_DIGIT), ""
        ).normalize_str

        def mask(character: str) -> str:
            is_unknown = regex.match(_LETTER_OR_DIGIT, character) and strip_known_alnum(
                character
            )
            return _UNASSIGNED if is_unknown else character

        return cache(mask)

    @cached_property
    def _merge_short(self):
        return lru_cache(_MAX_MEMO_ENTRIES)(self.merge)

    def _holds(self, first: int, second: int) -> bool:
        return self._merge_short(self._bytes[first] + self._bytes[second]) == (
            first,
            second,
        )


def _split_segments(
    texts: pa.Array, split_on_words: bool
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before each space that precedes a word, if ``split_on_words`` is set.

    This is safe because no match of the default pattern spans such a boundary.
    """
    data, offsets = get_binary_buffers(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    if split_on_words:
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_MAY_START_SPACE[data[spaces + 1]]]] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(
        data, boundaries
    ).dictionary_encode(), boundaries.searchsorted(offsets)


def _decode(ids: np.ndarray, vocabulary: pa.Array) -> bytes:
    if len(ids) > _LEAF_TOKENS:
        middle = len(ids) // 2
        return _decode(ids[:middle], vocabulary) + _decode(ids[middle:], vocabulary)
    tokens = vocabulary.take(ids)
    if tokens.null_count:
        raise IndexError("an id is not in the vocabulary")
    return get_binary_buffers(tokens)[0].tobytes()
