"""Inverted file (IVF) index for approximate inner product search.

Spherical k-means partitions the vectors into about ``3 sqrt(n)`` cells. Each vector is assigned to
its few nearest cells, and a query scans only the inverted list of its nearest cell. The cost per
query therefore grows with the square root of the number of vectors.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from forecourt.llm.arrays import lengths_to_offsets, segment_sums

_KMEANS_ITERATIONS = 5
_DOT_PRODUCTS_PER_BATCH = 1 << 20


class CellIndex(NamedTuple):
    """An IVF index: ``vectors``, cell centroids (``centres``) and inverted lists (``members``)."""

    vectors: np.ndarray
    centres: np.ndarray
    members: list[np.ndarray]

    @classmethod
    def of(
        cls, vectors: np.ndarray, cells_per_vector: int, seed: int = 0
    ) -> "CellIndex":
        """Index each vector in its ``cells_per_vector`` nearest cells, skipping zero vectors."""
        nonzero_ids = np.flatnonzero(vectors.any(axis=1))
        if not len(nonzero_ids):
            return cls(vectors, vectors[:0], [])
        num_cells = min(math.ceil(3 * math.sqrt(len(nonzero_ids))), len(nonzero_ids))
        points = vectors[nonzero_ids]
        centroids = _l2_normalize(
            np.random.default_rng(seed).choice(points, num_cells, replace=False)
        )
        for _ in range(_KMEANS_ITERATIONS):
            order, offsets = _group_by_cell(
                _find_nearest_cells(points, centroids), num_cells
            )
            centroids = _l2_normalize(centroids + segment_sums(points[order], offsets))
        cells_per_vector = min(cells_per_vector, num_cells)
        order, offsets = _group_by_cell(
            _find_nearest_cells(points, centroids, cells_per_vector), num_cells
        )
        return cls(
            vectors,
            centroids,
            np.split(nonzero_ids[order // cells_per_vector], offsets[1:-1]),
        )

    def search(
        self, queries: np.ndarray, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query IDs, vector IDs, inner products) for same-cell pairs meeting ``threshold``."""
        if not (self.members and len(queries)):
            return
        order, offsets = _group_by_cell(
            _find_nearest_cells(queries, self.centres), len(self.members)
        )
        for members, query_ids in zip(self.members, np.split(order, offsets[1:-1])):
            if len(members) and len(query_ids):
                cell_vectors = self.vectors.take(members, axis=0).T
                batch_size = _DOT_PRODUCTS_PER_BATCH // len(members) + 1
                for batch_ids in np.split(
                    query_ids, range(batch_size, len(query_ids), batch_size)
                ):
                    products = queries[batch_ids] @ cell_vectors
                    rows, columns = np.divmod(
                        np.flatnonzero(products >= threshold), len(members)
                    )
                    yield batch_ids[rows], members[columns], products[rows, columns]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _find_nearest_cells(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the IDs of each point's ``k`` nearest cells, flattened in point order."""
    batch_size = _DOT_PRODUCTS_PER_BATCH // len(centroids) + 1
    nearest = []
    for start in range(0, len(points), batch_size):
        scores = points[start : start + batch_size] @ centroids.T
        nearest.append(
            scores.argmax(axis=1) if k == 1 else scores.argpartition(-k)[:, -k:]
        )
    return np.concatenate(nearest).ravel()


def _group_by_cell(
    cell_ids: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    return np.argsort(cell_ids, kind="stable"), lengths_to_offsets(
        np.bincount(cell_ids, minlength=num_cells)
    )
