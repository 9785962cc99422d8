"""Task-local spatial index for nearest-neighbour search within one tile of a skewed cell."""

from collections.abc import Iterator, Sequence

import numpy as np

# Probes traverse the tree in batches of this size to bound memory usage.
_PROBES_PER_TRAVERSAL = 256


class BoxTree:
    """A balanced k-d tree with vectorized, level-by-level traversal over arrays of probes."""

    def __init__(self, points: np.ndarray, bands: Sequence[tuple[float, float]]):
        self.bands = bands
        self.n_points = len(points)
        depth = (self.n_points - 1).bit_length()
        # Leaves beyond n_points pad the tree to a power of two, and reuse the last point's coordinates.
        self.leaves = np.arange(1 << depth)
        self.boxes = []
        for level in range(depth + 1):
            node_leaves = self.leaves.reshape(1 << level, -1)
            coords = points.take(node_leaves, axis=0, mode="clip")
            low, high = coords.min(axis=1), coords.max(axis=1)
            self.boxes.append((low.T.copy(), high.T.copy()))
            split_coords = coords[
                np.arange(len(node_leaves)), :, (high - low).argmax(axis=1)
            ]
            self.leaves = np.take_along_axis(
                node_leaves, split_coords.argsort(axis=1), axis=1
            ).ravel()

    def nearest(
        self, probes: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of matched probes, with the separation and lowest id of their nearest matches.

        A subtree is pruned if it is farther away than a known match. If all its points match and are equidistant,
        it is treated as a single candidate, so large groups of ties are never traversed to the leaves.
        """
        min_ids = _aggregate_by_level(ids.take(self.leaves, mode="clip"), np.minimum)
        probe_coords = probes.T.copy()
        search_radius = np.full(len(probes), np.inf)
        candidates = []
        for probe, node in _iter_traversal_starts(len(probes)):
            for level, (low, high) in enumerate(self.boxes):
                all_match, may_match = self._compare(probe_coords, level, probe, node)
                above = probe_coords[:, probe] - high[:, node]
                below = low[:, node] - probe_coords[:, probe]
                min_dist = np.maximum(np.maximum(above, below).max(axis=0), 0.0)
                max_dist = -np.minimum(above, below).min(axis=0)
                np.minimum.at(search_radius, probe[all_match], max_dist[all_match])
                in_range = may_match & (min_dist <= search_radius[probe])
                tied = in_range & all_match & (min_dist == max_dist)
                candidates.append(
                    (probe[tied], np.abs(min_dist[tied]), min_ids[level][node[tied]])
                )
                probe, node = _children(probe[in_range & ~tied], node[in_range & ~tied])
        probe, separation, match_id = map(np.concatenate, zip(*candidates))
        order = np.lexsort((match_id, separation, probe))
        best = order[np.unique(probe[order], return_index=True)[1]]
        return probe[best], separation[best], match_id[best]

    def _compare(
        self, probe_coords: np.ndarray, level: int, probe: np.ndarray, node: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks: whether all points in each node match its probe, and whether any of them may."""
        all_match, may_match = np.ones((2, len(probe)), dtype=bool)
        for values, low, high, (band_low, band_high) in zip(
            probe_coords, *self.boxes[level], self.bands
        ):
            value = values[probe]
            min_diff = value - high[node]
            max_diff = value - low[node]
            all_match &= (min_diff > band_low) & (max_diff < band_high)
            may_match &= (max_diff > band_low) & (min_diff < band_high)
        return all_match, may_match


def _aggregate_by_level(leaf_values: np.ndarray, combine: np.ufunc) -> list[np.ndarray]:
    """Aggregate the leaf values of every subtree, returning one array per level from the root to the leaves."""
    levels = [leaf_values]
    while len(levels[0]) > 1:
        levels.insert(0, combine(levels[0][::2], levels[0][1::2]))
    return levels


def _iter_traversal_starts(n_probes: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, n_probes, _PROBES_PER_TRAVERSAL):
        probe = np.arange(start, min(start + _PROBES_PER_TRAVERSAL, n_probes))
        yield probe, np.zeros_like(probe)


def _children(probe: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([probe, probe]), np.concatenate([2 * node, 2 * node + 1])
