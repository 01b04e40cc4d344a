"""Sequence packing by power-of-two decomposition.

Each document is split into full-length chunks, and the remainder is split according to the binary
representation of its length. Each chunk is its own sequence, and chunks of the same length form a
bucket from which batches are sampled. No padding is needed and no sequence crosses a document
boundary (Pouransari et al., "Dataset Decomposition").
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, row_number, xxhash64
from tokenizers import Tokenizer

from orderlake.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    sizes_to_offsets,
    python_values,
    split_batches_by_text_size,
)
from orderlake.llm.frames import broadcast_with_code, spread, stored, text_or_empty
from orderlake.llm.token_cache import TOKEN_DTYPE, TokenCache
from orderlake.llm.words import split_words
from orderlake.session import checkpoint_to_storage

_CHUNKS_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_WORDS_PER_CALL = 256
_SEQUENCES_PER_SLICE = 256
_MAX_SLICES = 2**16


def pack_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_token_id: int = 1
) -> DataFrame:
    """Return one row per training sequence.

    Runs :func:`tokenize_and_chunk`, then :func:`assign_sequence_ids`.
    """
    return assign_sequence_ids(
        tokenize_and_chunk(docs, tokenizer_path, max_length, eos_token_id)
    )


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_token_id: int = 1
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows and split them into chunks, longest first, without a shuffle.

    Returns only ``doc_id, start, length, doc_tokens`` and ``ids``, which holds little-endian
    unsigned 32-bit integers. Every document ends with ``eos_token_id``, so a null or empty text
    produces one chunk of length 1. Duplicate rows are each chunked, and null IDs are preserved.
    """
    if max_length.bit_count() != 1 or max_length < 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pretokenize = (
        split_words if _ignores_white_space(tokenizer) else _dictionary_encode_texts
    )
    cache = broadcast_with_code(
        docs.sparkSession, TokenCache(partial(_encode_words, tokenizer))
    )

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_text_size(batches):
            data, byte_offsets = get_binary_buffers(
                cache.value.encode(*pretokenize(batch["text"]))
            )
            ids = np.insert(
                data.view(TOKEN_DTYPE),
                byte_offsets[1:] // TOKEN_DTYPE.itemsize,
                eos_token_id,
            )
            doc_tokens = np.diff(byte_offsets) // TOKEN_DTYPE.itemsize + 1
            doc_idx, lengths = _compute_chunk_lengths(doc_tokens, max_length)
            offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "start": offsets[:-1] - sizes_to_offsets(doc_tokens)[doc_idx],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_idx],
                    "ids": to_binary_array(ids, offsets),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty())
    return spread(texts).mapInArrow(chunk_batches, _CHUNKS_SCHEMA)


def assign_sequence_ids(chunks: DataFrame) -> DataFrame:
    """Add a contiguous, zero-based ``sequence_id`` and an ``offset`` column that is always 0.

    Each bucket gets one ID range, longest sequences first. Rows within a bucket are ordered by hash,
    which mixes the documents for training and is independent of the partitioning. IDs are assigned
    per slice, so only the slice counts (at most 65,536 per length) go through a single partition.
    """
    chunks = stored(chunks)
    num_slices = min(chunks.count() // _SEQUENCES_PER_SLICE + 1, _MAX_SLICES)
    shuffle_key = xxhash64("doc_id", "start")
    sliced = chunks.withColumn("slice", pmod(shuffle_key, lit(num_slices)))
    running_total = F.sum("count").over(Window.orderBy(desc("length"), "slice"))
    slice_counts = checkpoint_to_storage(
        sliced.groupBy("length", "slice").count()
    ).coalesce(1)
    first_ids = slice_counts.select(
        "length", "slice", (running_total - col("count")).alias("first_id")
    )
    slice_window = Window.partitionBy("length", "slice").orderBy(
        shuffle_key, *chunks.columns
    )
    return sliced.join(broadcast(first_ids), ["length", "slice"]).select(
        *chunks.columns,
        (col("first_id") + row_number().over(slice_window) - 1).alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by sequence length."""
    ordered = sequences.sortWithinPartitions("length", "sequence_id")
    ordered.write.parquet(path, partitionBy="length")


def _compute_chunk_lengths(
    doc_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of every chunk, in token order."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_tokens[:, None] // lengths
    counts[:, 1:] %= 2
    doc_idx, bucket_idx = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(lengths)
    )
    return doc_idx, lengths[bucket_idx]


def _ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer splits on whitespace and drops it, allowing per-word caching."""
    probe = " It's  a\ttest,\nof 12\vwhite\fspace\r\n. "
    ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (probe, *probe.split())
    ]
    return ids[0] == sum(ids[1:], [])


def _dictionary_encode_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    return texts.dictionary_encode(), np.arange(len(texts) + 1)


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    texts = [word.decode(errors="replace") for word in python_values(words)]
    ids, sizes = [], np.zeros(len(texts), np.int64)
    for start in range(0, len(texts), _WORDS_PER_CALL):
        batch = texts[start : start + _WORDS_PER_CALL]
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        np.add.at(sizes, start + np.array(encoding.word_ids, np.int64), 1)
    return to_binary_array(np.array(ids, TOKEN_DTYPE), sizes_to_offsets(sizes))
