"""In-memory routines for finding a star's branches. Each operates on one group's bounded sample or candidates."""

import numpy as np

# Local directions are estimated at this many points, using neighbourhoods sized as these fractions of the sample.
_NUM_PROBES = 256
_NEIGHBORHOOD_FRACTIONS = (1 / 48, 1 / 16, 1 / 6)
_REWEIGHTING_ITERATIONS = 20


def find_cone_modes(
    points: np.ndarray, cone_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find directional modes by mean shift, and return them with the number of points in each mode's cone.

    A mode points at the mean of the points in its cone. Every point seeds one search, and searches whose cones
    contain the same points are deduplicated.
    """
    unit_vectors = _normalize_rows(points)
    modes = []
    counts = []
    seen = set()
    active = unit_vectors
    while len(active):
        in_cone = active @ unit_vectors.T >= cone_cosine
        unseen = {
            key: row
            for row, key in enumerate(map(bytes, np.packbits(in_cone, axis=1)))
            if key not in seen
        }
        seen.update(unseen)
        in_cone = in_cone[list(unseen.values())]
        means = _normalize_rows(in_cone @ points)
        is_converged = ((means @ unit_vectors.T >= cone_cosine) == in_cone).all(axis=1)
        modes.append(means[is_converged])
        counts.append(in_cone[is_converged].sum(axis=1))
        active = means[~is_converged]
    return np.concatenate(modes), np.concatenate(counts)


def select_separated_directions(
    directions: np.ndarray,
    weights: np.ndarray,
    separation_cosine: float,
    min_weight: float,
    min_count: int,
    greedy: bool = False,
) -> list[int]:
    """Return the indices of a maximal set of pairwise separated directions, or an empty list if none qualifies.

    The set must have at least ``min_count`` directions and a total weight of at least ``min_weight``. The search is
    an exhaustive branch and bound in descending weight order. It prunes using the fact that a set contains at most
    one direction from any clique of mutually close directions. A ``greedy`` search tries only one set.
    """
    is_near = directions @ directions.T >= separation_cosine

    def weight_upper_bound(candidates: np.ndarray) -> float:
        total = 0
        is_remaining = np.isin(np.arange(len(weights)), candidates)
        while len(candidates):
            total = total + weights[candidates[0]]
            clique_candidates = candidates
            while len(clique_candidates):
                is_remaining[clique_candidates[0]] = False
                clique_candidates = clique_candidates[1:][
                    is_near[clique_candidates[0], clique_candidates[1:]]
                ]
            candidates = candidates[is_remaining[candidates]]
        return total

    def backtrack(selected: list[int], candidates: np.ndarray) -> list[int]:
        weight_deficit = min_weight - weights[selected].sum()
        if not len(candidates):
            return (
                selected if weight_deficit <= 0 and len(selected) >= min_count else []
            )
        for candidate in candidates[is_near[candidates[0], candidates]].tolist()[
            : 1 if greedy else None
        ]:
            if weight_upper_bound(candidates) < weight_deficit:
                break
            if solution := backtrack(
                [*selected, candidate], candidates[~is_near[candidate, candidates]]
            ):
                return solution
            candidates = candidates[candidates != candidate]
        return []

    return backtrack([], np.argsort(-weights, kind="stable"))


def estimate_hub(points: np.ndarray) -> np.ndarray:
    """Estimate where a point cloud's linear segments intersect. An asymmetric star's hub differs from its mean.

    A line is fitted to each of many neighbourhoods. The point closest to all lines is found by iteratively
    reweighted least squares, downweighting lines that fit poorly or pass far from the current estimate.
    """
    origin = points.mean(axis=0)
    n_dims = points.shape[1]
    scale = np.sqrt(np.square(points - origin).sum(axis=1).mean()) or 1.0
    points = (points - origin) / scale
    neighbor_idx = np.argsort(
        np.square(points).sum(axis=1) - 2 * points[:_NUM_PROBES] @ points.T, axis=1
    )
    neighborhoods = [
        points[neighbor_idx[:, : int(fraction * len(points)) + n_dims]]
        for fraction in _NEIGHBORHOOD_FRACTIONS
    ]
    centroids = [neighbors.mean(axis=1) for neighbors in neighborhoods]
    offsets = [
        neighbors - centroid[:, None]
        for neighbors, centroid in zip(neighborhoods, centroids)
    ]
    variances, eigenvectors = np.linalg.eigh(
        np.concatenate([x.mT @ x / x.shape[1] for x in offsets])
    )

    centroids, line_dirs = np.concatenate(centroids), eigenvectors[:, :, -1]
    projectors = np.eye(n_dims) - line_dirs[:, :, None] * line_dirs[:, None]
    residual_variance = np.abs(variances[:, :-1].sum(axis=1)) + 1e-6
    linearity = variances[:, -1] / (np.abs(variances[:, -2]) + 1e-6) + 1e-6
    weights = linearity
    for _ in range(_REWEIGHTING_ITERATIONS):
        normal_matrix = np.einsum(
            "l,lij->ij", weights, projectors
        ) + 1e-6 * weights.sum() * np.eye(n_dims)
        hub = np.linalg.solve(
            normal_matrix, np.einsum("l,lij,lj->i", weights, projectors, centroids)
        )
        squared_distances = np.square(
            np.einsum("lij,lj->li", projectors, hub - centroids)
        ).sum(axis=1)
        weights = linearity / (squared_distances + np.median(residual_variance))
    return origin + scale * hub


def intersect_branches(
    tips: np.ndarray,
    counts: np.ndarray,
    means: np.ndarray,
    covariances: np.ndarray,
    cone_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares intersection of the branch lines, and each of the ``tips`` projected onto its line.

    A branch's line passes through its mean along its principal axis. If that axis falls outside the branch's cone,
    as it can with few points, the tip's direction is used. Only the upper triangles of ``covariances`` are read.
    """
    tip_dirs = _normalize_rows(tips)
    principal_axes = np.linalg.eigh(covariances, "U").eigenvectors[:, :, -1]
    line_dirs = np.where(
        np.abs((principal_axes * tip_dirs).sum(axis=1, keepdims=True)) >= cone_cosine,
        principal_axes,
        tip_dirs,
    )
    weighted_projectors = counts[:, None, None] * (
        np.eye(tips.shape[1]) - line_dirs[:, :, None] * line_dirs[:, None]
    )
    hub = np.linalg.lstsq(
        weighted_projectors.sum(axis=0),
        np.einsum("lij,lj->i", weighted_projectors, means),
    )[0]
    return hub, means + line_dirs * ((tips - means) * line_dirs).sum(
        axis=1, keepdims=True
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
