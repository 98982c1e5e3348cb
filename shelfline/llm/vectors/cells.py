"""Spherical k-means cell index, with the number of probes per vector calibrated to a target recall."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from shelfline.llm.support.arrays import to_list_array, lengths_to_offsets
from shelfline.llm.support.frames import MaterialiseFn
from shelfline.llm.support.tasks import map_batches

# Maximum number of elements in the centroid matrix, which is sent to every task.
MAX_CENTROID_VALUES = 2**23
SAMPLES_PER_CELL = 40

_LLOYD_ITERATIONS = 4
_CALIBRATION_PAIRS = 2000
_MAX_DOT_PRODUCTS_PER_BLOCK = 2**21


class CellIndex(NamedTuple):
    """Unit-length `centroids`, and the number of nearest cells (`probes`) that each vector is assigned to."""

    centroids: np.ndarray
    probes: int


def normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Return the embeddings as L2-normalized float64 rows. They must be finite, non-zero and of equal dimension."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def core_cosine_threshold(threshold: float) -> float:
    """Return the cosine similarity to a shared centroid that guarantees two vectors meet `threshold`."""
    return math.cos(math.acos(threshold) / 2) + 1e-9


def fit_cell_index(
    vectors: DataFrame,
    n_vectors: int,
    dimension: int,
    threshold: float,
    recall: float,
    materialise: MaterialiseFn,
) -> CellIndex:
    """Fit a cell index for vectors of equal dimension on a hash-based sample of `SAMPLES_PER_CELL` per cell.

    Using `2 * sqrt(n_vectors)` cells balances the cost of assignment against that of pairwise comparison.
    """
    n_cells = max(
        1,
        min(
            math.isqrt(4 * n_vectors),
            n_vectors // SAMPLES_PER_CELL,
            MAX_CENTROID_VALUES // dimension,
        ),
    )
    hashed = vectors.withColumn("draw", pmod(xxhash64("vec_id"), lit(n_vectors)))
    sample = materialise(
        hashed.filter(col("draw") < max(SAMPLES_PER_CELL * n_cells, _CALIBRATION_PAIRS))
    )
    driver_sample_size = n_cells + _CALIBRATION_PAIRS
    driver_sample = (
        sample.filter(col("draw") < 2 * driver_sample_size)
        .orderBy("draw", "vec_id")
        .limit(driver_sample_size)
    )
    sample_vectors = normalize_embeddings(
        driver_sample.toArrow()["embedding"].combine_chunks()
    )

    centroids = _deduplicate_seeds(
        sample_vectors[:n_cells], core_cosine_threshold(threshold)
    )
    for _ in range(_LLOYD_ITERATIONS):
        centroids = _update_centroids(sample.select("embedding"), centroids)
    return CellIndex(
        centroids,
        _estimate_num_probes(
            centroids, sample_vectors[-_CALIBRATION_PAIRS:], threshold, recall
        ),
    )


def assign_cells(vectors: DataFrame, cells: CellIndex, threshold: float) -> DataFrame:
    """Add each vector's nearest `cells`, and `core`: the nearest cell if within `core_cosine_threshold`, else null."""
    schema = f"{vectors.schema.toDDL()}, cells array<int>, core int"
    return map_batches(
        vectors,
        partial(_assign_batches, cells, core_cosine_threshold(threshold)),
        schema,
    )


def _assign_batches(
    cells: CellIndex, core: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = normalize_embeddings(batch["embedding"])
        nearest = _find_nearest_centroids(vectors, cells.centroids, cells.probes)
        outside_core = (
            np.einsum("ij,ij->i", vectors, cells.centroids[nearest[:, 0]]) < core
        )
        cell_lists = to_list_array(
            nearest.ravel(), lengths_to_offsets(np.full(len(vectors), cells.probes))
        )
        yield batch.append_column("cells", cell_lists).append_column(
            "core", pa.array(nearest[:, 0], mask=outside_core)
        )


def _iter_row_blocks(
    rows: np.ndarray, comparisons_per_row: int
) -> Iterator[tuple[int, np.ndarray]]:
    block_size = max(1, _MAX_DOT_PRODUCTS_PER_BLOCK // comparisons_per_row)
    return (
        (start, rows[start : start + block_size])
        for start in range(0, len(rows), block_size)
    )


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest centroids, nearest first."""
    nearest = []
    for _, block in _iter_row_blocks(vectors, len(centroids)):
        distances = -(block @ centroids.T)
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        nearest.append(
            np.take_along_axis(
                top_k,
                np.take_along_axis(distances, top_k, axis=1).argsort(axis=1),
                axis=1,
            )
        )
    return np.concatenate(nearest).astype(np.int32)


def _deduplicate_seeds(seeds: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicates of earlier seeds, so that a large group of duplicate vectors gets a single cell."""
    duplicate_masks = [
        np.tril(block @ seeds.T >= threshold, start - 1).any(axis=1)
        for start, block in _iter_row_blocks(seeds, len(seeds))
    ]
    return seeds[~np.concatenate(duplicate_masks)]


def _update_centroids(sample: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one iteration of Lloyd's algorithm. Fixed-point sums make the result independent of summation order."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.shape, np.int64)
        for batch in batches:
            vectors = normalize_embeddings(batch["embedding"])
            np.add.at(
                totals,
                _find_nearest_centroids(vectors, centroids, 1)[:, 0],
                np.rint(vectors * 2**30).astype(np.int64),
            )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            [nonzero_indices, totals.ravel()[nonzero_indices]], names=["place", "total"]
        )

    summed = (
        map_batches(sample, compute_partial_sums, "place bigint, total bigint")
        .groupBy("place")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(centroids.shape)
    totals.flat[summed[0].to_numpy()] = summed[1].to_numpy()
    norms = np.linalg.norm(totals, axis=1, keepdims=True)
    return np.where(norms > 0, totals / np.maximum(norms, 1), centroids)


def _estimate_num_probes(
    centroids: np.ndarray, vectors: np.ndarray, threshold: float, recall: float
) -> int:
    """Return the fewest probes that achieve `recall` on worst-case synthetic pairs, exactly at the threshold."""
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal -= vectors * np.einsum("ij,ij->i", orthogonal, vectors)[:, None]
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    neighbours = threshold * vectors + math.sqrt(1 - threshold**2) * orthogonal
    for probes in range(1, len(centroids)):
        vector_cells = _find_nearest_centroids(vectors, centroids, probes)
        neighbour_cells = _find_nearest_centroids(neighbours, centroids, probes)
        if (vector_cells[:, :, None] == neighbour_cells[:, None, :]).any(
            axis=(1, 2)
        ).mean() >= recall:
            return probes
    return len(centroids)
