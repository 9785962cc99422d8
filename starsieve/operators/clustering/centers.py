"""The clustering model, a small set of numbered centers, and its nearest-center kernels."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.arrays import matrix_to_lists, create_model_df

# Conservative bound on the rounding error of a dot product, relative to the magnitude of its inputs.
_MATMUL_TOLERANCE = 1e-12

# Points are compared with the centers in slices of about this many values, so they fit in the CPU cache.
_VALUES_PER_SLICE = 32_000
_MIN_SLICE_ROWS = 256


class Centers(NamedTuple):
    """Cluster ``numbers`` in ascending order, with one row of ``coordinates`` per cluster."""

    numbers: np.ndarray
    coordinates: np.ndarray

    @classmethod
    def numbered(cls, coordinates) -> "Centers":
        """Create centers numbered from 0 in the given order."""
        return cls(
            np.arange(len(coordinates)), np.asarray(coordinates, dtype=np.float64)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the centers as a DataFrame with the columns ``cluster_no`` and ``center``."""
        return create_model_df(
            spark,
            {"cluster_no": self.numbers, "center": matrix_to_lists(self.coordinates)},
        )


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point (row) to each center (column), summed in axis order."""
    distances = np.zeros((len(points), len(centers)))
    for axis in range(points.shape[1]):
        distances += np.square(points[:, axis, None] - centers[:, axis])
    return distances


def nearest_center(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest center. Ties resolve to the lowest index."""
    assignments = np.empty(len(points), dtype=np.intp)
    center_indices = np.arange(len(centers), dtype=np.float64)
    for rows, membership in _iter_membership_matrices(points, centers):
        assignments[rows] = center_indices @ membership
    return assignments


def cluster_sums(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the point count, sum of squared distances and sum of offsets for each cluster.

    Offsets are relative to the center, which keeps the sums numerically stable far from the origin.
    """
    sums = np.zeros((len(centers), 2 + points.shape[1]))
    for rows, membership in _iter_membership_matrices(points, centers):
        offsets = centers.T @ membership
        np.subtract(points[rows].T, offsets, out=offsets)
        sums[:, 0] += membership.sum(axis=1)
        sums[:, 1] += membership @ np.einsum("ij,ij->j", offsets, offsets)
        sums[:, 2:] += membership @ offsets.T
    return sums


def mean_shifts(sums: np.ndarray) -> np.ndarray:
    """Return the shift from each center to its cluster mean, given :func:`cluster_sums`. Empty clusters get zero."""
    return sums[:, 2:] / np.maximum(sums[:, :1], 1)


def _iter_membership_matrices(
    points: np.ndarray, centers: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each slice of the points with a one-hot (centers x points) matrix marking the nearest centers.

    Matrix multiplication resolves nearly all points; near-ties fall back to exact distances.
    """
    origin = centers.mean(axis=0)
    shifted_centers = centers - origin
    slopes = -2 * shifted_centers
    intercepts = (shifted_centers * (shifted_centers + 2 * origin)).sum(
        axis=1, keepdims=True
    )
    max_abs_value = max(
        points.max(initial=0), -points.min(initial=0), np.abs(centers).max()
    )
    error_bound = _MATMUL_TOLERANCE * max_abs_value * np.abs(slopes).sum(axis=1).max()
    slice_size = max(_VALUES_PER_SLICE // max(centers.shape), _MIN_SLICE_ROWS)
    for start in range(0, len(points), slice_size):
        rows = slice(start, start + slice_size)
        scores = slopes @ points[rows].T
        scores += intercepts
        is_candidate = scores <= scores.min(axis=0) + error_bound
        if np.count_nonzero(is_candidate) != scores.shape[1]:
            is_ambiguous = is_candidate.sum(axis=0) != 1
            exact_nearest = squared_distances(
                points[rows][is_ambiguous], centers
            ).argmin(axis=1)
            is_candidate[:, is_ambiguous] = (
                np.arange(len(centers))[:, None] == exact_nearest
            )
        scores[:] = is_candidate
        yield rows, scores
