"""Estimate pulse periods as the median gap between the detections around a site."""

from bisect import bisect_left, bisect_right, insort

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.operators.matching import CellJoin, Tolerances, tolerance_join
from starsieve.operators.matching.bands import (
    as_bands,
    point_cell_key,
    mirror_bands,
    explode_probe_cells,
)
from starsieve.operators.ordering import get_median_rows, with_gaps
from starsieve.operators.signals.counts import TOLERANCES
from starsieve.operators.skew import GroupSummary, join_summary
from starsieve.settings import BLOCK_ROWS, TASK_ROWS
from starsieve.workspace import materialize

# A period needs at least two gaps.
_MIN_DISTINCT_TIMES = 3

# Re-sorting a neighborhood costs about as much as one incremental insert or removal per this many timestamps.
_TIMES_PER_UPDATE = 32


def pulse_periods(signals: DataFrame, tolerances: Tolerances = TOLERANCES) -> DataFrame:
    """Return ``n_times``, ``pulse_period`` and ``min_gap`` for each site matching at least three distinct times.

    The median is robust to missed pulses and long pauses between observing sessions, but it cannot be
    merged from partial aggregates. However, sites whose matches have the same bounding box have
    identical matches, so it is computed once per such *neighborhood*. A compact source is a single
    neighborhood, regardless of its size.

    The detections within range of a cell are replicated once per block of its neighborhoods, which avoids
    enumerating pairs. Only cells with too many detections for one task fall back to a distributed sort.
    """
    axes = list(tolerances)
    bands = as_bands(tolerances)
    detections = materialize(signals.select(*axes, "t"))
    timestamped = detections.filter("t IS NOT NULL")
    # These counts include duplicates and equal times, so they are only a prefilter. The exact check uses the gaps.
    site_counts = materialize(
        detections.groupBy(*axes).agg(F.count("t").alias("n_timed"))
    )

    bbox_aggs = {
        f"{agg_name}_{axis}": (agg_name, axis)
        for axis in axes
        for agg_name in ("min", "max")
    }
    sites = materialize(
        CellJoin(
            site_counts.select(*axes),
            site_counts.filter("n_timed > 0"),
            tolerances,
            points_visit=True,
        )
        .summary({**bbox_aggs, "n_matches": ("sum", "n_timed")})
        .filter(f"n_matches >= {_MIN_DISTINCT_TIMES}")
        .drop("n_matches")
    )
    neighborhoods = materialize(
        sites.groupBy(*bbox_aggs)
        .agg(F.min(F.struct(*axes)).alias("site"), F.count("*").alias("n_sites"))
        .selectExpr("* EXCEPT (site)", "site.*")
        .withColumn("_cell", point_cell_key(bands))
    )

    fits_in_task = F.col("count") <= TASK_ROWS.of(signals)

    def replicate_to_cells(df: DataFrame) -> tuple[DataFrame, GroupSummary, bool]:
        probes = explode_probe_cells(df, mirror_bands(bands))
        cell_sizes = GroupSummary(_cell_sizes(probes, neighborhoods), "count")
        return probes, cell_sizes, cell_sizes.table.filter(~fits_in_task).isEmpty()

    probes, cell_sizes, all_cells_fit = replicate_to_cells(timestamped)
    if not all_cells_fit:
        # Deduplication costs a shuffle, which is only worthwhile if it may shrink an oversized cell to fit in a task.
        timestamped = materialize(timestamped.distinct())
        probes, cell_sizes, all_cells_fit = replicate_to_cells(timestamped)
    neighborhoods, probes = cell_sizes.attach(
        neighborhoods, ["_cell"]
    ), cell_sizes.attach(probes, ["_cell"])

    periods = _median_gaps_by_sweep(
        neighborhoods.filter(fits_in_task),
        probes.filter(fits_in_task),
        axes,
        [*bbox_aggs, "n_sites"],
    )
    if not all_cells_fit:
        pairs = tolerance_join(
            neighborhoods.filter(~fits_in_task).select(*axes), timestamped, tolerances
        )
        fallback_periods = neighborhoods.join(
            _median_gaps_by_sorting(pairs, axes), axes
        )
        periods = periods.union(fallback_periods.select(*periods.columns))
    periods = periods.filter(f"n_times >= {_MIN_DISTINCT_TIMES}")
    return join_summary(sites, periods, list(bbox_aggs), "n_sites").select(
        *axes, "n_times", "pulse_period", "min_gap"
    )


class _SortedGaps:
    """Sorted times and the sorted gaps between them, maintained incrementally. Equal times have a gap of 0."""

    def __init__(self, times: np.ndarray):
        self.times = times.tolist()
        self.gaps = np.sort(np.diff(times)).tolist()

    def add(self, t: float) -> None:
        index = bisect_left(self.times, t)
        old_window = self.times[max(index - 1, 0) : index + 1]
        self.times.insert(index, t)
        self._replace(old_window, self.times[max(index - 1, 0) : index + 2])

    def remove(self, t: float) -> None:
        index = bisect_left(self.times, t)
        old_window = self.times[max(index - 1, 0) : index + 2]
        del self.times[index]
        self._replace(old_window, self.times[max(index - 1, 0) : index + 1])

    def summary(self) -> tuple[int, float, float]:
        """Return the number of distinct times, and the median and minimum gap between them."""
        first = bisect_right(self.gaps, 0)
        last = len(self.gaps) - 1
        if first > last:
            return 1, 0.0, 0.0
        median = (
            self.gaps[(first + last) // 2] + self.gaps[(first + last + 1) // 2]
        ) / 2
        return last - first + 2, median, self.gaps[first]

    def _replace(self, old_window: list[float], new_window: list[float]) -> None:
        for earlier, later in zip(old_window, old_window[1:]):
            del self.gaps[bisect_left(self.gaps, later - earlier)]
        for earlier, later in zip(new_window, new_window[1:]):
            insort(self.gaps, later - earlier)


def sweep_box_gap_stats(
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    points: np.ndarray,
    times: np.ndarray,
) -> list[tuple]:
    """Return the gap statistics of each box. Coordinates have one row per axis, and ``times`` must be ascending.

    Boxes are swept along the axis of greatest spread, so for a drifting source few points enter or leave at
    each step. Those points are found by binary search, between the previous and current position of each face.
    """
    sort_indices = np.argsort(points, axis=1)
    sorted_coords = np.take_along_axis(points, sort_indices, axis=1)
    faces = [
        (order, np.searchsorted(values, bounds, side).tolist())
        for corner, side in ((lower_bounds, "left"), (upper_bounds, "right"))
        for order, values, bounds in zip(sort_indices, sorted_coords, corner)
    ]
    sweep_keys = lower_bounds + upper_bounds
    stats, prev_box, active_mask, gaps = (
        [None] * lower_bounds.shape[1],
        0,
        None,
        _SortedGaps(times[:0]),
    )

    def is_in_box(box: int, indices: np.ndarray | slice) -> np.ndarray:
        return (
            (points[:, indices] >= lower_bounds[:, [box]])
            & (points[:, indices] <= upper_bounds[:, [box]])
        ).all(axis=0)

    for box in np.lexsort(sweep_keys[np.argsort(np.ptp(sweep_keys, axis=1))]).tolist():
        if active_mask is None:
            active_mask = np.zeros(len(times), bool)
            changed = np.flatnonzero(is_in_box(box, slice(None)))
        else:
            candidates = np.concatenate(
                [
                    order[slice(*sorted((offsets[prev_box], offsets[box])))]
                    for order, offsets in faces
                ]
            )
            changed = np.unique(
                candidates[is_in_box(box, candidates) != active_mask[candidates]]
            )
        active_mask[changed] ^= True
        if len(changed) * _TIMES_PER_UPDATE > len(gaps.times):
            gaps = _SortedGaps(times[active_mask])
        else:
            for t, entered in zip(times[changed].tolist(), active_mask[changed]):
                (gaps.add if entered else gaps.remove)(t)
        stats[box], prev_box = gaps.summary(), box
    return stats


def _cell_sizes(probes: DataFrame, neighborhoods: DataFrame) -> DataFrame:
    """Return each ``_cell`` that has neighborhoods, with the ``n_blocks`` they fill and its probe row ``count``."""
    return (
        probes.selectExpr("_cell", "true AS is_visitor")
        .union(neighborhoods.selectExpr("_cell", "false"))
        .groupBy("_cell")
        .agg(
            F.expr("count_if(is_visitor) AS count"),
            F.expr(
                f"ceil(count_if(NOT is_visitor) / {BLOCK_ROWS.of(probes)}) AS n_blocks"
            ),
        )
        .filter("n_blocks > 0")
    )


def _median_gaps_by_sweep(
    neighborhoods: DataFrame,
    probes: DataFrame,
    axes: list[str],
    passthrough_cols: list[str],
) -> DataFrame:
    def compute_gap_stats(boxes: pa.Table, detections: pa.Table) -> pa.Table:
        detections = detections.sort_by("t")
        lower_bounds, upper_bounds, points = (
            np.array([table[prefix + axis].to_numpy() for axis in axes])
            for table, prefix in ((boxes, "min_"), (boxes, "max_"), (detections, ""))
        )
        n_times, period, min_gap = np.reshape(
            sweep_box_gap_stats(
                lower_bounds, upper_bounds, points, detections["t"].to_numpy()
            ),
            (-1, 3),
        ).T
        stats = {
            "n_times": n_times.astype(np.int64),
            "pulse_period": period,
            "min_gap": min_gap,
        }
        return pa.table({name: boxes[name] for name in passthrough_cols} | stats)

    blocks = neighborhoods.select(
        "_cell", F.pmod(F.xxhash64(*axes), "n_blocks").alias("block"), *passthrough_cols
    )
    replicas = probes.selectExpr(
        "_cell", "explode(sequence(0L, n_blocks - 1)) AS block", *axes, "t"
    )
    schema = blocks.selectExpr(
        *passthrough_cols, "0L AS n_times", "0D AS pulse_period", "0D AS min_gap"
    ).schema
    return (
        blocks.groupBy("_cell", "block")
        .cogroup(replicas.groupBy("_cell", "block"))
        .applyInArrow(compute_gap_stats, schema)
    )


def _median_gaps_by_sorting(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Compute gap statistics for groups of any size, with one distributed sort for the gaps and one for the median."""
    gaps = with_gaps(pairs, keys, "match_t").filter("gap IS NOT NULL")
    return (
        get_median_rows(gaps, keys, "gap", "place")
        .groupBy(*keys, F.expr("n_values + 1 AS n_times"), F.expr("lowest AS min_gap"))
        .agg(F.avg("gap").alias("pulse_period"))
    )
