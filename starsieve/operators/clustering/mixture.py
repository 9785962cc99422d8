"""Gaussian mixture model with a uniform background component, fitted by expectation-maximization (EM).

Unlike k-means, components can differ in size and shape, and the background absorbs scattered outliers without a
manual threshold. Each iteration is one pass over the cached points and collects only per-component moments.
"""

from collections.abc import Iterator
from math import log, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import Coordinates
from starsieve.operators.arrays import to_matrix
from starsieve.operators.blocks import Blocks
from starsieve.operators.clustering.centers import Centers
from starsieve.operators.clustering.kmeans import MAX_ITERATIONS, TOLERANCE
from starsieve.settings import BLOCK_ROWS, MODEL_BYTES

BACKGROUND_CLUSTER = -1
INITIAL_VARIANCE = 25.0

# Added to the covariance diagonal so that it stays non-singular for degenerate or tiny clusters.
RIDGE = 1e-6

# A component whose total responsibility is below this threshold keeps its previous mean and covariance.
_MIN_TOTAL_RESPONSIBILITY = 1e-9

# Points are processed in slices of about this many offset values, so they fit in the CPU cache.
_VALUES_PER_SLICE = 1 << 17


class Mixture(NamedTuple):
    numbers: np.ndarray  # cluster numbers of the Gaussian components, ascending
    weights: (
        np.ndarray
    )  # mixing weights: background first, then the Gaussian components
    means: np.ndarray
    covariances: np.ndarray
    log_background: float

    @property
    def part_numbers(self) -> np.ndarray:
        return np.append(BACKGROUND_CLUSTER, self.numbers)

    def shares(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the responsibilities, log density and offsets from each mean for each slice of points (E-step)."""
        variances, eigenvectors = np.linalg.eigh(self.covariances)
        variances = np.maximum(variances, RIDGE)
        whitening = (eigenvectors / np.sqrt(variances)[:, None]).mT
        with np.errstate(divide="ignore"):
            log_coefficients = np.log(self.weights) + np.append(
                self.log_background, -np.log(2 * pi * variances).sum(axis=1) / 2
            )
        slice_size = max(_VALUES_PER_SLICE // self.means.size, 1)
        for start in range(0, len(points), slice_size):
            offsets = points[start : start + slice_size].T - self.means[:, :, None]
            log_probs = (
                log_coefficients[:, None]
                - np.pad(np.square(whitening @ offsets).sum(axis=1), ((1, 0), (0, 0)))
                / 2
            )
            max_log_prob = log_probs.max(axis=0)
            scaled_probs = np.exp(log_probs - max_log_prob)
            normalizer = scaled_probs.sum(axis=0)
            yield scaled_probs / normalizer, max_log_prob + np.log(normalizer), offsets

    def moments(self, points: np.ndarray) -> np.ndarray:
        """Return the flattened sufficient statistics: total responsibilities, then weighted first and second offset moments."""
        totals, first_moments, second_moments = map(
            np.zeros_like, (self.weights, self.means, self.covariances)
        )
        for responsibilities, _, offsets in self.shares(points):
            weighted_offsets = responsibilities[1:, None] * offsets
            totals += responsibilities.sum(axis=1)
            first_moments += weighted_offsets.sum(axis=2)
            second_moments += weighted_offsets @ offsets.mT
        return np.concatenate([totals, first_moments, second_moments], axis=None)

    def refitted(self, moments: np.ndarray) -> "Mixture":
        totals, first_moments, second_moments = np.split(
            moments, np.cumsum([self.weights.size, self.means.size])
        )
        is_active = totals[1:] >= _MIN_TOTAL_RESPONSIBILITY
        scale = is_active / np.maximum(totals[1:], _MIN_TOTAL_RESPONSIBILITY)
        shifts = first_moments.reshape(self.means.shape) * scale[:, None]
        raw_covariances = (
            second_moments.reshape(self.covariances.shape) * scale[:, None, None]
            - shifts[:, :, None] * shifts[:, None]
        )
        covariances = np.where(
            is_active[:, None, None],
            raw_covariances + RIDGE * np.eye(shifts.shape[1]),
            self.covariances,
        )
        return self._replace(
            weights=totals / totals.sum(),
            means=self.means + shifts,
            covariances=covariances,
        )


def fit_mixture(
    points_df: DataFrame,
    start: Centers,
    initial_variance: float = INITIAL_VARIANCE,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> tuple[Mixture, int]:
    """Run EM until no mean moves more than ``tol`` or ``max_iter`` is reached. Return the mixture and iteration count.

    An isotropic Gaussian is initialized at each center, and all weights start equal. The background is uniform over
    the bounding box of the points, with a minimum width of 1 on each axis. Empty input runs no iterations.
    """
    (axes, n_dims), n_components = Coordinates.of(points_df), len(start.numbers)
    if (
        start.coordinates.shape[1] != n_dims
        or start.numbers.min() <= BACKGROUND_CLUSTER
    ):
        raise ValueError(f"Expected centres of {n_dims} axes, with numbers from 0.")
    if 8 * n_components * n_dims * n_dims > MODEL_BYTES.of(points_df):
        raise ValueError(
            f"The covariances of {n_components} parts exceed {MODEL_BYTES.key}."
        )

    with Blocks(points_df.select(*axes), n_dims, BLOCK_ROWS.of(points_df)) as blocks:
        bounds = blocks.sum(
            lambda block: np.hstack([block, -block]).max(axis=0, initial=-np.inf),
            np.maximum,
        )
        mixture = Mixture(
            start.numbers,
            np.full(n_components + 1, 1 / (n_components + 1)),
            start.coordinates,
            np.tile(initial_variance * np.eye(n_dims), (n_components, 1, 1)),
            -sum(log(max(extent, 1)) for extent in bounds[:n_dims] + bounds[n_dims:]),
        )
        n_iter, converged = 0, not np.isfinite(bounds).all()
        while not converged and n_iter < max_iter:
            previous, mixture = mixture, mixture.refitted(blocks.sum(mixture.moments))
            n_iter, converged = (
                n_iter + 1,
                np.linalg.norm(mixture.means - previous.means, axis=1).max() <= tol,
            )
    return mixture, n_iter


def label_by_mixture(points_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the most likely ``cluster_no``, its responsibility as ``membership``, and the point's ``log_density``.

    Outliers are labeled ``BACKGROUND_CLUSTER``, and ties resolve to the lowest cluster number. Supports
    streaming DataFrames.
    """

    @F.arrow_udf("cluster_no long, membership double, log_density double")
    def predict(*columns: pa.Array) -> pa.Array:
        slice_predictions = [
            (
                mixture.part_numbers[responsibilities.argmax(axis=0)],
                responsibilities.max(axis=0),
                log_density,
            )
            for responsibilities, log_density, _ in mixture.shares(to_matrix(columns))
        ]
        fields = map(np.concatenate, zip(*slice_predictions))
        return pa.StructArray.from_arrays(
            fields, ["cluster_no", "membership", "log_density"]
        )

    return points_df.withColumn(
        "_label", predict(*Coordinates.of(points_df).columns)
    ).select(*points_df.columns, "_label.*")
