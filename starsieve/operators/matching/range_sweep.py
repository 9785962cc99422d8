"""Aggregate each probe's matches without enumerating them, using offline range queries within one task.

On each axis, a probe matches an interval of the sorted points. The band width is the same for all probes, so the
sorted order can be split into *slabs* such that every interval is a suffix of one slab plus a prefix of the next.
With a slab fixed on each axis, this reduces to a dominance query: the points ranked below a limit on every axis.

These queries are answered by a vectorized sweep along the last axis, with nested Fenwick trees for the others:
O(n log^2 n) lookups for three axes. No subtraction is needed, so min and bitwise OR work the same way as sum.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Up to this many pairs, brute-force comparison is faster than building trees.
DIRECT_PAIRS = 1 << 17


def summarize_matches(
    probes: np.ndarray,
    points: np.ndarray,
    bands: Sequence[tuple[float, float]],
    measures: Sequence[tuple[str, pa.Array]],
) -> list[pa.Array]:
    """Compute each measure, an (aggregate function, point values) pair, over every probe's matches."""
    accumulators = [
        _Accumulator(agg_func, values, len(probes)) for agg_func, values in measures
    ]
    axes = list(map(_AxisIndex, probes.T, points.T, bands))
    can_match = np.all([axis.starts < axis.ends for axis in axes], axis=0)
    _aggregate_by_slabs(
        accumulators, axes, np.arange(len(points)), np.flatnonzero(can_match), []
    )
    return [acc.result() for acc in accumulators]


class _Accumulator:
    """State of one aggregate: an integer input per point and a running result per probe.

    Sum and bitwise OR require integer values. Min and max operate on ranks, so they support any sortable type.
    """

    def __init__(self, agg_func: str, values: pa.Array, n_probes: int):
        self.ranked = None
        if agg_func in ("min", "max"):
            sort_idx = pc.array_sort_indices(
                values, order="ascending" if agg_func == "min" else "descending"
            )
            self.ranked = values.take(sort_idx)
            self.combine = np.minimum
            self.neutral = len(values)
            self.numbers = sort_idx.to_numpy().argsort()
        else:
            self.combine = {"sum": np.add, "bit_or": np.bitwise_or}[agg_func]
            self.neutral = 0
            self.numbers = values.fill_null(0).to_numpy()
        self.totals = np.full(n_probes, self.neutral, dtype=np.int64)

    def add(self, probe_idx: np.ndarray, partials: np.ndarray) -> None:
        self.totals[probe_idx] = self.combine(self.totals[probe_idx], partials)

    def result(self) -> pa.Array:
        if self.ranked is None:
            return pa.array(self.totals)
        return self.ranked.take(pa.array(self.totals, mask=self.totals == self.neutral))


class _AxisOrder(NamedTuple):
    """Ascending or descending point order on one axis. Each probe selects the points ranked below its limit."""

    points: np.ndarray
    ranks: np.ndarray
    limits: np.ndarray


class _AxisIndex:
    """Sorted index for one axis. Each probe matches ranks in ``[starts, ends)``; ``cuts`` holds the slab boundaries."""

    def __init__(
        self, probes: np.ndarray, points: np.ndarray, band: tuple[float, float]
    ):
        sort_idx, n = points.argsort(), len(points)
        sorted_values = points[sort_idx]
        self.ranks = np.empty(n, np.int64)
        self.ranks[sort_idx] = np.arange(n)
        self.starts = _binary_search(
            lambda values: probes - values >= band[1], sorted_values, len(probes)
        )
        self.ends = _binary_search(
            lambda values: probes - values > band[0], sorted_values, len(probes)
        )
        self.forwards = _AxisOrder(sort_idx, self.ranks, self.ends)
        self.backwards = _AxisOrder(
            sort_idx[::-1].copy(), n - 1 - self.ranks, n - self.starts
        )

        self.cuts = [0]
        while self.cuts[-1] < n:
            self.cuts.append(
                self.ends[
                    (self.starts > self.cuts[-1]) & (self.starts < self.ends)
                ].min(initial=n)
            )


def _binary_search(
    predicate: Callable[[np.ndarray], np.ndarray],
    sorted_values: np.ndarray,
    n_probes: int,
) -> np.ndarray:
    """Count the leading values that satisfy ``predicate`` for each probe, using a vectorized binary search.

    The band's own predicate is evaluated, so floating-point rounding cannot shift a boundary.
    """
    counts = np.zeros(n_probes, np.int64)
    for bit in reversed(range(len(sorted_values).bit_length())):
        next_counts = counts + (1 << bit)
        can_advance = (next_counts <= len(sorted_values)) & predicate(
            sorted_values.take(next_counts - 1, mode="clip")
        )
        counts = np.where(can_advance, next_counts, counts)
    return counts


def _aggregate_by_slabs(
    folds: list[_Accumulator],
    axes: list[_AxisIndex],
    point_idx: np.ndarray,
    probe_idx: np.ndarray,
    orders: list[_AxisOrder],
) -> None:
    """Recursively partition by the next axis's slabs, and by whether a probe matches a slab's prefix or suffix."""
    if len(point_idx) * len(probe_idx) <= DIRECT_PAIRS:
        matches = np.ones((len(probe_idx), len(point_idx)), bool)
        for axis in axes:
            ranks = axis.ranks[point_idx]
            matches &= (axis.starts[probe_idx, None] <= ranks) & (
                ranks < axis.ends[probe_idx, None]
            )
        for acc in folds:
            acc.add(
                probe_idx,
                acc.combine.reduce(
                    np.where(matches, acc.numbers[point_idx], acc.neutral), axis=1
                ),
            )
    elif len(orders) == len(axes):
        _aggregate_below_limits(
            folds, point_idx[None], probe_idx, np.zeros_like(probe_idx), orders
        )
    else:
        axis = axes[len(orders)]
        starts = axis.starts[probe_idx]
        ends = axis.ends[probe_idx]
        slabs = np.searchsorted(axis.cuts, axis.ranks[point_idx], "right") - 1
        for slab in np.unique(slabs):
            slab_points, (low, high) = (
                point_idx[slabs == slab],
                axis.cuts[slab : slab + 2],
            )
            _aggregate_by_slabs(
                folds,
                axes,
                slab_points,
                probe_idx[(starts <= low) & (ends > low)],
                [*orders, axis.forwards],
            )
            _aggregate_by_slabs(
                folds,
                axes,
                slab_points,
                probe_idx[(starts > low) & (starts < high)],
                [*orders, axis.backwards],
            )


def _aggregate_below_limits(
    folds: list[_Accumulator],
    nodes: np.ndarray,
    probe_idx: np.ndarray,
    node_idx: np.ndarray,
    orders: list[_AxisOrder],
) -> None:
    """For each probe, aggregate the points in its node (a row of ``nodes``) ranked below its limit in every order."""
    order, *remaining_orders = orders
    (n_nodes, node_size), n_ranks = nodes.shape, len(order.ranks)
    ranks = np.sort(order.ranks[nodes])
    flat_ranks = (ranks + n_ranks * np.arange(n_nodes)[:, None]).ravel()
    counts = (
        flat_ranks.searchsorted(order.limits[probe_idx] + n_ranks * node_idx)
        - node_size * node_idx
    )
    nodes = order.points[ranks]

    if not remaining_orders:
        matched = np.flatnonzero(counts)
        last_idx = (node_size * node_idx + counts - 1)[matched]
        for acc in folds:
            acc.add(
                probe_idx[matched],
                acc.combine.accumulate(acc.numbers[nodes], axis=1).take(last_idx),
            )
        return
    # As in a Fenwick tree, a prefix of length k decomposes into one aligned segment per set bit of k.
    for bit in range(node_size.bit_length()):
        if len(active := np.flatnonzero(counts & (1 << bit))):
            segments = nodes[:, : node_size >> bit << bit].reshape(
                n_nodes, -1, 1 << bit
            )[:, ::2]
            segment_idx = node_idx[active] * segments.shape[1] + (
                counts[active] >> (bit + 1)
            )
            _aggregate_below_limits(
                folds,
                segments.reshape(-1, 1 << bit),
                probe_idx[active],
                segment_idx,
                remaining_orders,
            )
