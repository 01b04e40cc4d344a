"""Packed n-gram tables, where each row holds many n-grams of one language and shard.

Within a task, n-grams are the columns of a token array, with the last token in row 0. Packing
takes about half the space of storing one row per n-gram.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderlake.llm.arrays import (
    combine_hashes,
    mix64,
    pack,
    positions_by_label,
    to_record_batch,
    iter_releasing_memory,
    unpack,
)
from orderlake.llm.frames import spark_schema

ComputeFn = Callable[[pa.Table], Iterable[dict]]

_HASH_BATCH_SIZE = 2**16


def by_shard(rows: DataFrame, compute: ComputeFn, schema: pa.Schema) -> DataFrame:
    """Apply ``compute`` to each (shard, language) group, adding ``lang`` to its output rows."""

    def apply(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([_compute_batch(group, compute, schema)])

    return rows.groupBy("shard", "lang").applyInArrow(apply, spark_schema(schema))


def by_row(rows: DataFrame, compute: ComputeFn, schema: pa.Schema) -> DataFrame:
    """Like :func:`by_shard`, but apply ``compute`` to each row separately, avoiding a shuffle."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            for i in range(len(batch)):
                yield _compute_batch(pa.table(batch[i : i + 1]), compute, schema)

    return rows.mapInArrow(apply, spark_schema(schema))


def _compute_batch(
    rows: pa.Table, compute: ComputeFn, schema: pa.Schema
) -> pa.RecordBatch:
    lang = {"lang": rows["lang"][0].as_py()}
    return to_record_batch([row | lang for row in compute(rows)], schema)


def suffix_hashes(grams: np.ndarray) -> list[np.ndarray]:
    """Return 64-bit hashes of the n-grams' suffixes, one array per suffix length from 0 to n."""
    hashes = [np.zeros(grams.shape[1], np.uint64)]
    for tokens in grams:
        hashes.append(mix64(combine_hashes(hashes[-1], tokens.view(np.uint64))))
    return [h.view(np.int64) for h in hashes]


def hash_grams(grams: np.ndarray) -> np.ndarray:
    return suffix_hashes(grams)[-1]


def distinct_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the inverse indices that reconstruct the input."""
    encoded = pc.dictionary_encode(hash_grams(grams))
    inverse = encoded.indices.to_numpy()
    idx = np.empty(len(encoded.dictionary), np.int64)
    idx[inverse] = np.arange(len(inverse))
    return grams.take(idx, axis=1), inverse


def pack_grams(grams: np.ndarray) -> dict:
    """Dictionary-encode n-grams, using code 0 for the first occurrence of each token.

    Token hashes do not compress, so each one is stored only once.
    """
    encoded = pc.dictionary_encode(grams.ravel())
    tokens = encoded.dictionary.to_numpy()
    codes = encoded.indices.to_numpy().astype(np.min_scalar_type(len(tokens))) + 1
    codes[1:] *= codes[1:] <= np.maximum.accumulate(codes[:-1])
    codes[0] = 0
    return {"length": len(grams), "tokens": tokens.tobytes(), "grams": pack(codes)}


def pack_indexed_grams(tokens: np.ndarray, grams: np.ndarray) -> dict:
    """Like :func:`pack_grams`, but take indices into distinct tokens, avoiding a hash table."""
    flat = grams.ravel().astype(np.intp)
    first_seen = np.full(len(tokens), len(flat))
    np.minimum.at(first_seen, flat, np.arange(len(flat)))
    first_idx = np.sort(first_seen[first_seen < len(flat)])
    code_by_token = np.empty(len(tokens), np.min_scalar_type(len(first_idx)))
    code_by_token[flat[first_idx]] = np.arange(1, len(first_idx) + 1)
    codes = code_by_token.take(flat)
    codes[first_idx] = 0
    return {
        "length": len(grams),
        "tokens": tokens[flat[first_idx]].tobytes(),
        "grams": pack(codes),
    }


def unpack_grams(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return a packed row's distinct tokens, and its n-grams as indices into them."""
    tokens = np.frombuffer(row["tokens"], np.int64)
    codes = unpack(row["grams"], np.min_scalar_type(len(tokens)))
    codes[np.flatnonzero(codes == 0)] = np.arange(1, len(tokens) + 1)
    return tokens, (codes - 1).reshape(row["length"], -1)


def unpack_all_grams(rows: pa.Table) -> np.ndarray:
    packed = rows.select(["length", "tokens", "grams"]).to_pylist()
    return np.concatenate([np.take(*unpack_grams(row)) for row in packed], axis=1)


def shard_hashes(
    hashes: np.ndarray, shards: np.ndarray, **values: np.ndarray
) -> Iterator[dict]:
    """Yield one row per shard with sorted, delta-encoded n-gram hashes and their values.

    Tokens are omitted because these n-grams are only used for lookups.
    """
    for shard, idx in positions_by_label(shards):
        idx = idx[np.argsort(hashes[idx])]
        packed = {name: pack(column[idx]) for name, column in values.items()}
        yield {"shard": shard, "grams": pack(np.diff(hashes[idx], prepend=0))} | packed


def unpack_hashes(packed: Iterable[bytes]) -> np.ndarray:
    return np.concatenate([unpack(deltas, np.int64).cumsum() for deltas in packed])


class WeightTable:
    """Lookup table for the ``weights`` of :func:`shard_hashes` rows, at most 20 bytes per entry.

    Hashes are uniformly distributed, so their leading bits locate them in the sorted array to
    within one or two probes. A separate hash table would use several times as much memory.
    """

    def __init__(self, rows: list[dict]):
        # Append the maximum hash as a sentinel so that every search terminates.
        rows = [
            *rows,
            {"grams": pack(np.int64([2**63 - 1])), "weights": pack(np.int32([0]))},
        ]
        hashes = unpack_hashes(row["grams"] for row in rows)
        weights = np.concatenate([unpack(row["weights"], np.int32) for row in rows])
        weights = weights.take(np.argsort(hashes, kind="stable"))
        hashes.sort()
        duplicate_idx = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
        np.add.at(
            weights, hashes.searchsorted(hashes[duplicate_idx]), weights[duplicate_idx]
        )
        self._hashes = hashes
        self._weights = weights
        self._bits = len(hashes).bit_length()
        self._starts = np.zeros(2**self._bits + 1, np.int32)
        for batch in np.array_split(hashes, len(hashes) // _HASH_BATCH_SIZE + 1):
            np.add.at(self._starts, self._leading(batch) + 1, np.int32(1))
        np.cumsum(self._starts, dtype=np.int32, out=self._starts)

    def weights_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the total weight of each n-gram, or 0 if it is not in the table."""
        idx = self._starts.take(self._leading(hashes)).astype(np.intp)
        pending = np.flatnonzero(self._hashes.take(idx) < hashes)
        while len(pending):
            idx[pending] = next_idx = idx[pending] + 1
            pending = pending.compress(
                self._hashes.take(next_idx) < hashes.take(pending)
            )
        return self._weights.take(idx) * (self._hashes.take(idx) == hashes)

    def _leading(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - self._bits) + 2 ** (self._bits - 1)
