"""Tests for product quantization, checked against a brute-force k-means reference."""

from math import inf, nan

import numpy as np
import pytest

from starsieve.llm.queries import compressed_embeddings
from starsieve.llm.vector_codes import BOUNDS_DTYPE, decompress, reassign

SCHEMA = "vec_id long, embedding array<double>, label int"


def reference_pq_codes(
    vectors: list, n_subspaces: int = 8, n_centroids: int = 16, n_iterations: int = 6
):
    """Return the PQ codes, squared quantization errors and codebooks. ``vectors`` must be sorted by ID."""
    codes, errors, codebooks = [], 0, []
    for subvectors in np.hsplit(
        np.floor(np.array(vectors, float) * 4096).astype(np.int64), n_subspaces
    ):
        codebook = subvectors[:n_centroids].copy()
        for iteration in range(n_iterations + 1):
            squared_distances = np.square(subvectors[:, None] - codebook).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            for label in set(labels) if iteration < n_iterations else ():
                codebook[label] = (
                    subvectors[labels == label].sum(axis=0) // (labels == label).sum()
                )
        codes.append(labels)
        errors += squared_distances.min(axis=1)
        codebooks.append(codebook)
    return (
        [bytes(code) for code in np.transpose(codes).tolist()],
        errors.tolist(),
        np.array(codebooks),
    )


def test_bounds_stay_tight_when_centroid_returns_to_original_position():
    initial = [[0, 0], [10, 0]]
    moved = [[0, 0], [10, 400]]
    subvectors = np.array([[4, 0]])
    bounds = np.zeros(1, BOUNDS_DTYPE)
    assert reassign(subvectors, bounds, np.array([initial])) == 1
    assert reassign(subvectors, bounds, np.array([initial, moved, initial])) == 0
    assert bounds.tolist() == [(0, 4, 0, 6, 0)]
    assert (
        reassign(
            subvectors, bounds, np.array([initial, moved, initial, [[0, 0], [7, 0]]])
        )
        == 1
    )
    assert bounds.tolist() == [(1, 3, 3, 4, 3)]
