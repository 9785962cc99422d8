"""K-means that fits one or more values of k in shared passes over the data.

``pyspark.ml`` fits one k at a time from a single initialization and cannot warm-start from given centers. It
would need fourteen times as many passes for an elbow curve, and each fit would be sensitive to poor initialization.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.vectors import Coordinates
from starsieve.operators.arrays import matrix_to_lists, create_model_df
from starsieve.operators.blocks import Blocks
from starsieve.operators.clustering.centers import (
    Centers,
    cluster_sums,
    mean_shifts,
    nearest_center,
    squared_distances,
)
from starsieve.settings import BLOCK_ROWS

SEED = 888
TOLERANCE = 1e-4
MAX_ITERATIONS = 100
ELBOW_KS = range(1, 15)

# Initial centers are selected from candidates that are sampled over a few passes.
_SAMPLING_PASSES = 3
_SAMPLES_PER_PASS = 96
_RESTARTS = 16


class KMeansFit(NamedTuple):
    """Fitted centers, the number of iterations run, and the size and cost of each cluster."""

    centers: Centers
    rounds: int
    sizes: np.ndarray
    costs: np.ndarray


def fit_kmeans(
    points_df: DataFrame,
    k: int = 6,
    seed: int = SEED,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> KMeansFit:
    """Fit ``k`` centers, or fewer if there are fewer than ``k`` distinct points."""
    return fit_kmeans_range(points_df, [k], seed, tol, max_iter)[k]


def fit_kmeans_range(
    points_df: DataFrame,
    ks: Sequence[int],
    seed: int = SEED,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> dict[int, KMeansFit]:
    """Fit every k in ``ks``. Each fit stops when no center moves more than ``tol``, or after ``max_iter`` iterations.

    As in k-means|| (Bahmani et al., 2012), initialization runs on a few hundred weighted candidates instead of
    the full dataset. This sample is small enough to run several restarts and keep the best.
    """
    if min(ks) < 1:
        raise ValueError("k must be at least 1.")
    with _pack_point_blocks(points_df) as blocks:
        candidates = _sample_candidates(blocks, max(ks), seed)
        if not len(candidates):
            return {
                k: KMeansFit(Centers.numbered(candidates), 0, np.zeros(0), np.zeros(0))
                for k in ks
            }
        (sums,) = _aggregate_cluster_sums(blocks, [candidates])
        candidate_means = candidates + mean_shifts(sums)
        weights = sums[:, 0]
        initial_center_sets = [
            _select_initial_centers(
                candidate_means, weights, k, np.random.default_rng([seed, k])
            )
            for k in ks
        ]
        return dict(
            zip(
                ks,
                _run_lloyd(
                    blocks, initial_center_sets, tol, max_iter, spares=candidates
                ),
            )
        )


def refine_centers(
    points_df: DataFrame,
    start: Centers,
    tol: float = TOLERANCE,
    max_iter: int = MAX_ITERATIONS,
) -> KMeansFit:
    """Run k-means from the given initial centers. Centers of empty clusters are left unchanged."""
    with _pack_point_blocks(points_df) as blocks:
        return _run_lloyd(blocks, [start], tol, max_iter)[0]


def fitted_centers(spark: SparkSession, fits: dict[int, KMeansFit]) -> DataFrame:
    """Return one row per ``k`` and ``cluster_no``, with the cluster's ``center``, ``n_points`` and ``cost``."""
    return create_model_df(
        spark,
        {
            "k": np.repeat(
                list(fits), [len(fit.sizes) for fit in fits.values()]
            ).astype(np.int32),
            "cluster_no": np.concatenate(
                [fit.centers.numbers for fit in fits.values()]
            ),
            "center": pa.concat_arrays(
                [matrix_to_lists(fit.centers.coordinates) for fit in fits.values()]
            ),
            "n_points": np.concatenate([fit.sizes for fit in fits.values()]).astype(
                np.int64
            ),
            "cost": np.concatenate([fit.costs for fit in fits.values()]),
        },
    )


def kmeans_cost_curve(spark: SparkSession, fits: dict[int, KMeansFit]) -> DataFrame:
    """Return the elbow curve: one row per ``k`` with its ``centers``, ``n_total`` and ``total_cost``."""
    return (
        fitted_centers(spark, fits)
        .groupBy("k")
        .agg(
            F.expr("sort_array(collect_list(struct(cluster_no, center))) AS centers"),
            F.expr("sum(n_points) AS n_total"),
            F.expr("sum(cost) AS total_cost"),
        )
    )


def mark_elbow(curve_df: DataFrame) -> DataFrame:
    """Add ``saving``, the relative cost reduction from the previous k, and ``is_elbow`` to a cost curve.

    The elbow is the point of diminishing returns: the k after which ``saving`` drops the most.
    """
    window_sql = "OVER (ORDER BY k)"
    return (
        curve_df.selectExpr(
            "*", f"1 - try_divide(total_cost, lag(total_cost) {window_sql}) AS saving"
        )
        .selectExpr(
            "*",
            f"nvl2(lag(k) {window_sql}, nvl(saving, 0), NULL) - lead(nvl(saving, 0)) {window_sql} AS _fall",
        )
        .selectExpr(
            "* EXCEPT (_fall)",
            "row_number() OVER (ORDER BY _fall DESC NULLS LAST, k) = 1 AS is_elbow",
        )
    )


def _pack_point_blocks(points_df: DataFrame) -> Blocks:
    """Pack the points into blocks reused by every pass. Each row is a hash that seeds sampling, then the coordinates."""
    axes, n_dims = Coordinates.of(points_df)
    row_hash = F.shiftrightunsigned(F.xxhash64(*points_df.columns), 11)
    return Blocks(
        points_df.select(row_hash, *axes), 1 + n_dims, BLOCK_ROWS.of(points_df)
    )


def _run_lloyd(
    blocks: Blocks,
    initial_center_sets: Sequence[Centers],
    tol: float,
    max_iter: int,
    spares: np.ndarray | None = None,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm, updating all unconverged center sets in a single pass per iteration.

    The center of an empty cluster is reseeded to the farthest point in ``spares`` if given, and otherwise left unchanged.
    """
    center_sets = list(initial_center_sets)
    iterations = [0] * len(initial_center_sets)
    active_indices = list(range(len(initial_center_sets)))
    while active_indices and iterations[active_indices[0]] < max_iter:
        active_sums = _aggregate_cluster_sums(
            blocks, [center_sets[i].coordinates for i in active_indices]
        )
        for i, sums in zip(list(active_indices), active_sums):
            cluster_numbers, coordinates = center_sets[i]
            new_coordinates = coordinates + mean_shifts(sums)
            if spares is not None and not sums[:, 0].all():
                new_coordinates[sums[:, 0].argmin()] = spares[
                    squared_distances(spares, new_coordinates).min(axis=1).argmax()
                ]
            center_sets[i], iterations[i] = (
                Centers(cluster_numbers, new_coordinates),
                iterations[i] + 1,
            )
            if np.linalg.norm(new_coordinates - coordinates, axis=1).max() <= tol:
                active_indices.remove(i)
    final_sums = _aggregate_cluster_sums(
        blocks, [centers.coordinates for centers in center_sets]
    )
    return [
        KMeansFit(centers, n_iter, sums[:, 0], sums[:, 1])
        for centers, n_iter, sums in zip(center_sets, iterations, final_sums)
    ]


def _aggregate_cluster_sums(
    blocks: Blocks, center_sets: list[np.ndarray]
) -> list[np.ndarray]:
    """Aggregate :func:`cluster_sums` over all blocks for each center set."""

    def compute_block_sums(block: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [cluster_sums(block[:, 1:], centers) for centers in center_sets]
        )

    end_offsets = np.cumsum([len(centers) for centers in center_sets])
    return np.split(
        blocks.sum(compute_block_sums).reshape(end_offsets[-1], -1), end_offsets[:-1]
    )


def _sample_candidates(blocks: Blocks, k: int, seed: int) -> np.ndarray:
    """Sample distinct points, first uniformly and then weighted by squared distance to the nearest candidate.

    Each point gets an exponentially distributed key seeded by its row hash, and the smallest keys are
    selected. The sample is deterministic regardless of partitioning and task retries.
    """
    candidates, n_passes = np.empty((0, blocks.width - 1)), 0
    select_smallest = partial(
        _select_smallest_keys, n=max(_SAMPLES_PER_PASS, 2 * k), width=blocks.width
    )
    while n_passes < _SAMPLING_PASSES or len(candidates) < k:
        (hash_multiplier,) = np.random.SeedSequence([seed, n_passes]).generate_state(
            1, np.uint64
        ) | np.uint64(1)
        samples = blocks.sum(
            lambda block: select_smallest(
                _compute_sampling_keys(block, candidates, hash_multiplier)
            ),
            select_smallest,
        )
        if not len(samples):
            break
        candidates = np.unique(
            np.vstack([candidates, samples.reshape(-1, blocks.width)[:, 1:]]), axis=0
        )
        n_passes += 1
    return candidates


def _compute_sampling_keys(
    block: np.ndarray, candidates: np.ndarray, hash_multiplier: np.uint64
) -> np.ndarray:
    """Return flattened (sampling key, coordinates) rows for the points that are not yet candidates."""
    points = block[:, 1:]
    weights = np.ones(len(block))
    if len(candidates):
        weights = np.square(
            points - candidates[nearest_center(points, candidates)]
        ).sum(axis=1)
    uniform = ((block[:, 0].astype(np.uint64) * hash_multiplier >> 11) + 1) / 2**53
    is_eligible = weights > 0
    return np.column_stack(
        [-np.log(uniform[is_eligible]) / weights[is_eligible], points[is_eligible]]
    ).ravel()


def _select_smallest_keys(*clocks: np.ndarray, n: int, width: int) -> np.ndarray:
    rows = np.concatenate(clocks).reshape(-1, width)
    return rows[np.argsort(rows[:, 0])[:n]].ravel()


def _select_initial_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> Centers:
    """Run weighted k-means++ on the candidates several times and return the lowest-cost centers, sorted by coordinates."""
    pairwise_distances = squared_distances(points, points)
    fits = (
        _fit_weighted_kmeans(
            points,
            weights,
            _greedy_kmeans_plus_plus(pairwise_distances, weights, k, rng),
        )
        for _ in range(_RESTARTS)
    )
    centers, _ = min(fits, key=lambda fit: fit[1])
    return Centers.numbered(centers[np.lexsort(centers.T[::-1])])


def _greedy_kmeans_plus_plus(
    pairwise_distances: np.ndarray,
    weights: np.ndarray,
    k: int,
    rng: np.random.Generator,
) -> list[int]:
    """Select center indices with greedy k-means++, keeping the lowest-cost of a few distance-weighted samples per step."""
    center_indices = [rng.choice(len(weights), p=weights / weights.sum())]
    costs = weights * pairwise_distances[center_indices[0]]
    while len(center_indices) < k and costs.any():
        trial_indices = rng.choice(
            len(weights), size=2 + k.bit_length(), p=costs / costs.sum()
        )
        trial_costs = np.minimum(costs, weights * pairwise_distances[trial_indices])
        best_trial = trial_costs.sum(axis=1).argmin()
        center_indices.append(trial_indices[best_trial])
        costs = trial_costs[best_trial]
    return center_indices


def _fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, start: list[int]
) -> tuple[np.ndarray, float]:
    centers, cost = points[start], np.inf
    while True:
        distances = squared_distances(points, centers)
        cost, previous_cost = weights @ distances.min(axis=1), cost
        if not cost < previous_cost:
            return centers, cost
        membership = (
            distances.argmin(axis=1) == np.arange(len(centers))[:, None]
        ) * weights
        cluster_weights = membership.sum(axis=1, keepdims=True)
        centers = np.divide(
            membership @ points,
            cluster_weights,
            out=centers.copy(),
            where=cluster_weights > 0,
        )
