"""Task-local connected components over *cliques*: grid cells so small that all signals in one match each other."""

from itertools import count, product
from math import frexp, nextafter, prod

import numpy as np

from starsieve.operators.components import union_find_roots

# A clique is at least half a tolerance wide, so a match lies at most two cliques away on an axis.
NEIGHBOR_RADIUS = 2


def clique_side(tolerance: float) -> float:
    """Return the largest power of two below the tolerance. Powers of two keep all clique arithmetic exact."""
    return 2.0 ** (frexp(nextafter(tolerance, 0))[1] - 1)


def label_site_components(sites: np.ndarray, tolerances: np.ndarray) -> np.ndarray:
    """Return a connected component label for each row of ``sites``, computed within a single task.

    Two cliques are compared row by row only while their bounding boxes allow a match and they are not yet connected.
    """
    with np.errstate(over="ignore"):
        keys, strides = _clique_keys(sites, tolerances)
    keys, clique_ids, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    sites = sites[np.argsort(clique_ids)]
    starts = np.cumsum(sizes) - sizes
    low = np.minimum.reduceat(sites, starts)
    high = np.maximum.reduceat(sites, starts)

    a, b = _find_neighbor_pairs(keys, strides)
    is_near = (np.maximum(low[a] - high[b], low[b] - high[a]) < tolerances).all(axis=1)
    a, b = np.where(sizes[a] <= sizes[b], (a, b), (b, a))[:, is_near]
    first_rows_match = (np.abs(sites[starts[a]] - sites[starts[b]]) < tolerances).all(
        axis=1
    )
    labels = union_find_roots(len(keys), a[first_rows_match], b[first_rows_match])

    for offset in count():
        is_pending = (labels[a] != labels[b]) & (offset < sizes[a])
        a, b = a[is_pending], b[is_pending]
        if not len(a):
            return labels[clique_ids]
        probes = sites[starts[a] + offset]
        is_near = (np.maximum(probes - high[b], low[b] - probes) < tolerances).all(
            axis=1
        )
        pair_idx, row_idx = _expand_ranges(starts[b], sizes[b] * is_near)
        for axis, tolerance in enumerate(tolerances):
            matches = np.abs(probes[pair_idx, axis] - sites[row_idx, axis]) < tolerance
            pair_idx = pair_idx[matches]
            row_idx = row_idx[matches]
        if len(pair_idx):
            labels = union_find_roots(
                len(keys), labels[a[pair_idx]], labels[b[pair_idx]]
            )[labels]


def _clique_keys(
    sites: np.ndarray, tolerances: np.ndarray
) -> tuple[np.ndarray, list[int]]:
    """Return each row's integer clique key and the per-axis strides. Gaps beyond the neighbour radius are compressed."""
    grid_coords = []
    for values, side in zip(sites.T, map(clique_side, tolerances)):
        corners = np.where(
            np.abs(values) < side * 2**52, np.floor(values / side) * side, values
        )
        corners, corner_idx = np.unique(corners, return_inverse=True)
        steps = np.minimum(
            np.diff(corners, prepend=corners[0]) / side, NEIGHBOR_RADIUS + 1
        )
        grid_coords.append(np.cumsum(steps.astype(np.int64))[corner_idx])
    extents = [int(coords.max()) + 2 * NEIGHBOR_RADIUS + 1 for coords in grid_coords]
    strides = [prod(extents[axis + 1 :]) for axis in range(len(extents))]
    dtype = np.int64 if prod(extents) < 2**63 else object
    return (
        sum(
            coords.astype(dtype) * stride
            for coords, stride in zip(grid_coords, strides)
        ),
        strides,
    )


def _find_neighbor_pairs(keys: np.ndarray, strides: list[int]) -> np.ndarray:
    """Return the indices into the sorted ``keys`` of every pair of cliques within the neighbour radius."""
    pairs = []
    for steps in product(
        range(-NEIGHBOR_RADIUS, NEIGHBOR_RADIUS + 1), repeat=len(strides) - 1
    ):
        key_offset = sum(step * stride for step, stride in zip(steps, strides))
        if key_offset >= 0:
            starts = keys.searchsorted(keys + max(key_offset - NEIGHBOR_RADIUS, 1))
            pairs.append(
                _expand_ranges(
                    starts,
                    keys.searchsorted(keys + key_offset + NEIGHBOR_RADIUS, "right")
                    - starts,
                )
            )
    return np.hstack(pairs)


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into two arrays: the range index and the value of each element."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts + lengths - np.cumsum(lengths))[range_idx],
    )
