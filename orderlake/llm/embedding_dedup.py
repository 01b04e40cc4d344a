"""Find near-duplicate embeddings by blockwise cosine similarity within spherical k-means cells.

The method follows Abbas et al., "SemDeDup", except that each vector is assigned to several cells
so that pairs across a cell boundary are found. Cells only determine the candidate pairs; every link
is verified by a cosine similarity computed in double precision.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    exists,
    forall,
    lit,
    mode,
    pmod,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from orderlake.llm.arrays import sizes_to_offsets
from orderlake.llm.frames import KeyedRows, spread, stored_step
from orderlake.llm.linking import group_exact_duplicates, assign_components, link_groups
from orderlake.session import checkpoint_to_storage

# Caps the broadcast centroids at 64 MB. Cells that are still too large are split into tiles.
_MAX_CENTRE_VALUES = 2**24
_BLOCK_VALUES = 2**21
_LEAST_PROBES = 4


def find_similar_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    probes: int | None = None,
    cells: int | None = None,
    sample_per_cell: int = 64,
    iterations: int = 4,
) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept`` columns to ``(vec_id, embedding)`` rows.

    Each vector is assigned to its ``probes`` nearest cells and linked to the vectors in them with
    cosine similarity of at least ``threshold``. The smallest id in each connected component becomes
    its ``component_id`` and is kept. ``cells`` defaults to the square root of the vector count, and
    centroids are fitted on a hash-based sample of about ``sample_per_cell`` vectors per cell.
    ``probes`` defaults to four, plus one for each fourfold increase beyond 256 cells, which keeps
    recall above 95% for pairs with similarity 0.9.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked. Vectors of different dimensions are not linked to each other. Identical vectors and
    duplicate rows are always linked.
    """
    rows = KeyedRows(embeddings, "vec_id", "embedding")
    vectors = rows.select(col("embedding").alias("payload"))
    # Each vector is shuffled once per probe, so upcast floats only in the task that uses them.
    if dict(vectors.dtypes)["payload"] != "array<float>":
        vectors = vectors.withColumn("payload", col("payload").cast("array<double>"))
    fit = partial(
        fit_centres, cells=cells, sample_per_cell=sample_per_cell, iterations=iterations
    )
    labels = _label_vectors(spread(vectors), fit, threshold, probes)
    labels = labels.withColumn("kept", col("key") == col("component_id"))
    return rows.attach(rows.with_ids(labels, "component_id"))


def fit_centres(
    vectors: DataFrame, cells: int | None, sample_per_cell: int, iterations: int
) -> np.ndarray:
    """Fit unit-norm centroids to ``(key, payload)`` rows with Lloyd's algorithm.

    Each iteration collects only the per-cell sums to the driver.
    """
    count, dim = vectors.agg(F.count("*"), mode(size("payload"), True)).first()
    if not count:
        return np.ones((1, 1), np.float32)
    cells = max(min(cells or math.isqrt(count), count, _MAX_CENTRE_VALUES // dim), 1)
    sample = vectors.filter(pmod(xxhash64("key"), lit(count)) < cells * sample_per_cell)
    num_partitions = math.ceil(cells * sample_per_cell * max(dim, cells) / 2**26)
    sample = checkpoint_to_storage(
        sample.select("key", "payload").repartition(num_partitions)
    )
    seeds = (
        vectors.orderBy(xxhash64("key"), "key").limit(cells).select("payload").toArrow()
    )
    centroids = _to_unit_vectors(seeds["payload"].combine_chunks(), dim)
    for _ in range(iterations):
        sums = _sum_by_cell(sample, centroids)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


@stored_step
def _label_vectors(
    vectors: DataFrame, fit: Callable, threshold: float, probes: int | None
) -> DataFrame:
    is_finite = forall("payload", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & exists("payload", lambda value: value != 0)
    digest = when(is_valid, unhex(sha2(col("payload").cast("string"), 256)))
    hashed = checkpoint_to_storage(vectors.withColumn("digest", digest))
    exact_groups = group_exact_duplicates(hashed)
    distinct = checkpoint_to_storage(
        hashed.join(exact_groups.select("key", col("count").alias("copies")), "key")
    )
    centroids = vectors.sparkSession.sparkContext.broadcast(fit(distinct))
    probes = probes or max(math.ceil(math.log(len(centroids.value), 4)), _LEAST_PROBES)

    @arrow_udf("array<long>")
    def nearest_cells(payloads: pa.Array) -> pa.Array:
        nearest = _find_nearest_cells(
            _to_unit_vectors(payloads, centroids.value.shape[1]),
            centroids.value,
            probes,
        )
        cell_lists = pa.FixedSizeListArray.from_arrays(
            nearest.ravel(), nearest.shape[1]
        )
        return cell_lists.cast(pa.list_(pa.int64()))

    members = checkpoint_to_storage(
        distinct.drop("digest").withColumn("groups", nearest_cells("payload"))
    )
    compare = partial(_cosine_links, threshold=threshold)
    links = link_groups(members, compare, size("payload") / _BLOCK_VALUES)
    return assign_components(hashed.drop("payload"), exact_groups, links)


def _sum_by_cell(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sum the unit vectors in each cell, using fixed point so the result is order-independent."""
    broadcast_centroids = sample.sparkSession.sparkContext.broadcast(centroids)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(broadcast_centroids.value.shape, np.int64)
        for batch in batches:
            unit_vectors = _to_unit_vectors(batch["payload"], sums.shape[1])
            cells = _find_nearest_cells(unit_vectors, broadcast_centroids.value, 1)[
                :, 0
            ]
            np.add.at(sums, cells, (unit_vectors * 2**24).astype(np.int64))
        indices = np.flatnonzero(sums)
        yield pa.record_batch({"place": indices, "value": sums.ravel()[indices]})

    partial_sums = sample.mapInArrow(sum_partition, "place long, value long")
    indices, values = partial_sums.groupBy("place").sum("value").toArrow().columns
    broadcast_centroids.unpersist()
    sums = np.zeros(centroids.size, np.float32)
    sums[indices.to_numpy()] = values.to_numpy()
    return sums.reshape(centroids.shape)


def _group_by_dimension(vectors: pa.Array) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each dimension to its row indices and matrix of vectors.

    Each vector is scaled by a power of two to prevent overflow.
    """
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    starts, by_length = sizes_to_offsets(lengths), {}
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        matrix = values[starts[rows, None] + np.arange(length)].astype(
            np.float64, copy=False
        )
        exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        by_length[length] = rows, np.ldexp(matrix, -exponents)
    return by_length


def _to_unit_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize vectors for cell assignment.

    Vectors shorter than ``dim`` are zero-padded; longer ones are summed in chunks of ``dim``.
    """
    unit_vectors = np.zeros((len(vectors), dim), np.float32)
    for length, (rows, matrix) in _group_by_dimension(vectors).items():
        normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        padded = np.pad(normalized, ((0, 0), (0, -length % dim)))
        unit_vectors[rows] = padded.reshape(len(rows), -1, dim).sum(axis=1)
    return unit_vectors


def _find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    k = min(k, len(centroids))
    chunks = np.array_split(
        unit_vectors, len(unit_vectors) * len(centroids) // _BLOCK_VALUES + 1
    )
    ranked = (np.argpartition(-chunk @ centroids.T, k - 1, axis=1) for chunk in chunks)
    return np.concatenate([cells[:, :k].copy() for cells in ranked])


def _cosine_links(left: pa.Array, right: pa.Array, threshold: float) -> np.ndarray:
    linked = np.zeros((len(left), len(right)), bool)
    left_by_dim = _group_by_dimension(left)
    right_by_dim = _group_by_dimension(right)
    for dim in left_by_dim.keys() & right_by_dim.keys():
        (rows, left_matrix), (columns, right_matrix) = (
            left_by_dim[dim],
            right_by_dim[dim],
        )
        norms = np.outer(
            np.linalg.norm(left_matrix, axis=1), np.linalg.norm(right_matrix, axis=1)
        )
        linked[np.ix_(rows, columns)] = (
            left_matrix @ right_matrix.T / norms >= threshold
        )
    return linked
