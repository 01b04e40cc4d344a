"""NumPy and Arrow helpers for processing a batch of rows within a task.

Variable-length rows are stored as a flat array plus ``offsets``, which has one more entry than
there are rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

BATCH_BYTES = 4 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def sizes_to_offsets(sizes) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value and length of each run of consecutive equal values."""
    starts = run_starts(values)
    return values[starts], np.diff(starts, append=len(values))


def positions_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each distinct label with its indices in ascending order. Labels must be non-negative."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    unique_labels, counts = run_length_encode(labels[order])
    return zip(unique_labels.tolist(), np.split(order, np.cumsum(counts)[:-1]))


def lexicographic_argsort(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort integer rows, with the first column as primary sort key.

    This is a radix sort that packs each digit and the row index into 64 bits. Sorting plain
    integers is vectorised, which makes it several times faster than ``np.lexsort``.
    """
    num_rows = len(columns[0])
    order = np.arange(num_rows)
    index_bits = num_rows.bit_length()
    if not num_rows:
        return order
    indices = order.view(np.uint64)
    digits = []
    used_bits = 64
    for column in reversed(columns):
        values = column.astype(np.uint64) - column.min().astype(np.uint64)
        remaining_bits = int(values.max()).bit_length()
        while remaining_bits > 0:
            if used_bits == 64:
                digits.append(np.zeros(num_rows, np.uint64))
                used_bits = index_bits
            chunk_bits = min(remaining_bits, 64 - used_bits)
            digits[-1] |= values << used_bits
            values >>= chunk_bits
            used_bits = used_bits + chunk_bits
            remaining_bits = remaining_bits - chunk_bits
    for digit in digits:
        sorted_keys = np.sort(digit.take(order) | indices)
        order = order.take(sorted_keys.view(np.int64) & 2**index_bits - 1)
    return order


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """Compute ``values % divisor`` several times faster, as NumPy vectorises only the division."""
    return values - values // divisor * divisor


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash keys to shards in blocks of 256, since adjacent keys tend to be in the same batch."""
    return (mix64((keys >> 8).view(np.uint64)) % num_shards).astype(np.int64)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two unsigned 64-bit values into an order-dependent hash."""
    return (left * _GOLDEN_GAMMA) ^ right


def slide(values: np.ndarray, window_size: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window by repeatedly doubling the span; the last two spans may overlap."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def get_binary_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array containing the raw bytes of each row's values."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


def python_values(column: pa.Array | pa.ChunkedArray) -> list:
    """Convert a flat column without nulls to a list, several times faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


def iter_struct_lists(column: pa.Array) -> Iterator[list[tuple]]:
    """Yield each row's array of flat structs as a list of tuples; null becomes an empty list."""
    items = zip(*map(python_values, column.flatten().flatten()))
    for count in python_values(column.value_lengths().fill_null(0)):
        yield list(islice(items, count))


def bounded_slices(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> list[slice]:
    """Return consecutive slices of about ``max_bytes`` each, never splitting an individual text."""
    starts = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    boundaries = [*run_starts(starts // max_bytes).tolist(), len(texts)]
    return [slice(*bounds) for bounds in pairwise(boundaries)]


def iter_releasing_memory(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Release unused memory after each batch and task, so workers do not stay at peak usage."""
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to bound per-batch memory usage."""
    for batch in iter_releasing_memory(batches):
        yield from (batch[row_slice] for row_slice in bounded_slices(batch["text"]))


def pack(values: np.ndarray) -> bytes:
    """Compress numbers for a shuffle, grouping bytes as in Parquet's BYTE_STREAM_SPLIT encoding."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    flush_mode = zstandard.COMPRESSOBJ_FLUSH_BLOCK
    blocks = [
        stream.compress(plane.copy()) + stream.flush(flush_mode)
        for plane in byte_planes
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(packed: bytes, dtype) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompressobj().decompress(packed)
    byte_planes = np.frombuffer(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.stack(list(byte_planes), axis=1).view(dtype).ravel()


def unpack_all(column: pa.ChunkedArray, dtype) -> np.ndarray:
    arrays = (unpack(packed, dtype) for packed in column.to_pylist())
    return np.concatenate([np.zeros(0, dtype), *arrays])
