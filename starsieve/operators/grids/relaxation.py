"""Jacobi relaxation (iterative neighbour averaging), with convergence checked independently for each grid.

All active cells of a grid are updated simultaneously from the previous sweep's values. Tiles run each
round of sweeps twice: first to report their changes, which determine each grid's final sweep, and then
again up to that sweep to compute the values.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql
from starsieve.operators.grids.stencil import (
    CELL_KEYS,
    GRID_KEYS,
    IS_KNOWN,
    NEIGHBOR_OFFSETS,
)
from starsieve.operators.grids.summaries import CONVERGENCE_TOLERANCE, grid_sizes
from starsieve.operators.grids.tiles import (
    TileBatch,
    neighbor_sum,
    pack_tiles,
    max_halo_width,
)
from starsieve.operators.skew import GroupSummary, join_summary
from starsieve.workspace import materialize

_GRID_SCHEMA = "plate_id long, snapshot_no long"
_TRACE_SCHEMA = (
    f"{_GRID_SCHEMA}, sweep int, max_change double, total double, n_moving long"
)
_VALUE_SCHEMA = f"{_GRID_SCHEMA}, sweeps int, last_change double, r long, c long, value double, is_missing boolean"


class RelaxationResult(NamedTuple):
    """The relaxed cells and their convergence history.

    ``cells`` has one row per cell, with its ``temperature``, whether it ``is_missing`` in the input, and
    its grid's ``sweeps``, ``last_change`` and ``converged`` (null if the grid has no active cells).
    ``history`` has one row per grid and ``sweep``, with the ``max_change`` and the active cells' ``mean``.
    """

    cells: DataFrame
    history: DataFrame


class _FinalSweepStats(NamedTuple):
    """Each relaxed grid's ``sweeps`` and ``last_change``, and whether that table is small enough to broadcast."""

    table: DataFrame
    is_small: bool

    def attach(self, cells: DataFrame) -> DataFrame:
        """Deduplicate ``cells`` and join their grid's stats. Grid sizes are computed only if the join needs them."""
        deduplicated = cells.dropDuplicates(list(CELL_KEYS))
        if self.is_small:
            return deduplicated.join(F.broadcast(self.table), list(GRID_KEYS), "left")
        stats_with_sizes = grid_sizes(cells).join(self.table, list(GRID_KEYS))
        return join_summary(
            deduplicated, stats_with_sizes, GRID_KEYS, "n_rows", "left"
        ).drop("n_rows")


def grid_fill_gaps(
    cells: DataFrame, max_sweeps: int, tol: float = CONVERGENCE_TOLERANCE
) -> RelaxationResult:
    """Fill missing cells by iteratively averaging their neighbours, starting from 0. Known cells are unchanged.

    Only the missing cells and their known neighbours are tiled and swept. The other known cells never leave the JVM.
    """
    missing, known = (
        cells.filter(cond).select(*CELL_KEYS, "temperature")
        for cond in (f"NOT {IS_KNOWN}", IS_KNOWN)
    )
    neighbors_sql = ", ".join(
        f"struct(r + ({dr}) AS r, c + ({dc}) AS c)"
        for dr, dc in NEIGHBOR_OFFSETS.values()
    )
    boundary = known.join(
        missing.selectExpr(*GRID_KEYS, f"inline(array({neighbors_sql}))"),
        list(CELL_KEYS),
        "left_semi",
    )
    filled, final_stats = _relax(missing.union(boundary), max_sweeps, tol, fill=True)
    unchanged = final_stats.attach(known).selectExpr(
        "*", "false AS is_missing", f"last_change <= {double_sql(tol)} AS converged"
    )
    return filled._replace(
        cells=filled.cells.filter("is_missing").unionByName(unchanged)
    )


def grid_smooth_repeatedly(
    cells: DataFrame, max_sweeps: int, tol: float = CONVERGENCE_TOLERANCE
) -> RelaxationResult:
    """Iteratively smooth known cells with four known neighbours. Others are unchanged, and missing cells are null."""
    smoothed, _ = _relax(cells, max_sweeps, tol, fill=False)
    return smoothed


def _relax(
    cells: DataFrame, max_sweeps: int, tol: float, fill: bool
) -> tuple[RelaxationResult, _FinalSweepStats]:
    if max_sweeps < 1:
        raise ValueError("At least one sweep is needed.")
    sweeps_per_round = max_halo_width(cells)
    pending = cells.selectExpr(
        *CELL_KEYS,
        f"IF({IS_KNOWN}, temperature, 0D) AS value",
        f"NOT {IS_KNOWN} AS is_missing",
    )
    is_converged = F.expr(f"last_change <= {double_sql(tol)}")
    finished, histories, round_stats = [], [], []
    for n_completed in range(0, max_sweeps, sweeps_per_round):
        sweeps = range(
            n_completed + 1, min(n_completed + sweeps_per_round, max_sweeps) + 1
        )
        updated, history, stats = _run_sweep_round(pending, sweeps, tol, fill)
        histories.append(history)
        round_stats.append(stats)
        if sweeps[-1] == max_sweeps:
            finished.append(updated)
            break
        updated = materialize(updated)
        finished.append(updated.filter(is_converged | F.isnull("sweeps")))
        pending = updated.filter(~is_converged)
        if pending.isEmpty():
            break

    temperature = F.expr("value" if fill else "IF(is_missing, NULL, value)").alias(
        "temperature"
    )
    result = RelaxationResult(
        reduce(DataFrame.union, finished).select(
            *CELL_KEYS,
            temperature,
            "is_missing",
            "sweeps",
            "last_change",
            is_converged.alias("converged"),
        ),
        reduce(DataFrame.union, histories),
    )
    # Each grid finishes in a single round, so the union of final stats is no larger than the first round's stats.
    final_stats = [
        *(stats.table.filter(is_converged) for stats in round_stats[:-1]),
        round_stats[-1].table,
    ]
    return result, _FinalSweepStats(
        reduce(DataFrame.union, final_stats).drop("n_tiles"), round_stats[0].is_small
    )


def _run_sweep_round(
    cells: DataFrame, sweeps: range, tol: float, fill: bool
) -> tuple[DataFrame, DataFrame, GroupSummary]:
    """Run one round of sweeps and return the updated cells, the round's history and each grid's last-sweep stats."""
    tiles = materialize(pack_tiles(cells, ["value", "is_missing"], halo=len(sweeps)))
    converged_at = F.min(F.when(F.col("max_change") <= tol, F.col("sweep"))).over(
        Window.partitionBy(*GRID_KEYS)
    )
    history = materialize(
        tiles.mapInArrow(
            partial(_trace_changes, sweeps=sweeps, fill=fill), _TRACE_SCHEMA
        )
        .groupBy(*GRID_KEYS, "sweep")
        .agg(
            F.expr("max(max_change) AS max_change"),
            F.expr("try_divide(sum(total), sum(n_moving)) AS mean"),
            F.expr("count(*) AS n_tiles"),
        )
        .withColumn("last_sweep", F.coalesce(converged_at, F.lit(sweeps[-1])))
        .filter("sweep <= last_sweep")
    )
    last_rows = history.filter("sweep = last_sweep").selectExpr(
        *GRID_KEYS,
        "IF(isnull(mean), NULL, sweep) AS sweeps",
        "IF(isnull(mean), NULL, max_change) AS last_change",
        "n_tiles",
    )
    stats = GroupSummary(last_rows, "n_tiles", stored=True)
    updated = (
        stats.attach(tiles, GRID_KEYS)
        .drop("n_tiles")
        .mapInArrow(
            partial(_compute_final_values, sweeps=sweeps, fill=fill), _VALUE_SCHEMA
        )
    )
    return (
        updated,
        history.filter("mean IS NOT NULL").drop("n_tiles", "last_sweep"),
        stats,
    )


class _Sweeper:
    """Jacobi iteration state for a batch of tiles: the cell values and the indices of the active cells."""

    def __init__(self, tiles: TileBatch, fill: bool):
        self.values = np.append(tiles.field("value"), 0.0)
        is_known = np.append(~tiles.field("is_missing"), False)
        candidates = np.flatnonzero(tiles.field("is_missing") == fill)
        neighbors = tiles.neighbors()[:, candidates]
        active = slice(None) if fill else is_known[neighbors].all(axis=0)
        self.moving = candidates[active]
        self.neighbors = np.ascontiguousarray(neighbors[:, active])
        # A missing cell without neighbours has a neighbour sum of 0, so it keeps its initial value.
        self.degree = np.maximum((self.neighbors >= 0).sum(axis=0), 1.0)

    def next_values(self) -> np.ndarray:
        return neighbor_sum(self.values, self.neighbors) / self.degree


def _trace_changes(
    batches: Iterator[pa.RecordBatch], sweeps: range, fill: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = TileBatch(batch)
        sweeper = _Sweeper(tiles, fill)
        owned = np.flatnonzero(tiles.field("is_own")[sweeper.moving])
        active_tiles, starts = np.unique(
            tiles.owner[sweeper.moving[owned]], return_index=True
        )
        n_active = np.bincount(tiles.owner[sweeper.moving[owned]], minlength=len(batch))
        current = sweeper.values[sweeper.moving[owned]]
        max_change, total = np.zeros((2, len(batch), len(sweeps)))
        for i in range(len(sweeps)):
            sweeper.values[sweeper.moving] = updated = sweeper.next_values()
            current, previous = updated[owned], current
            max_change[active_tiles, i] = np.maximum.reduceat(
                np.abs(current - previous), starts
            )
            total[active_tiles, i] = np.add.reduceat(current, starts)
        tile_idx = np.repeat(np.arange(len(batch)), len(sweeps))
        yield pa.record_batch(
            {name: batch[name].take(tile_idx) for name in GRID_KEYS}
            | {
                "sweep": np.tile(np.array(sweeps, dtype=np.int32), len(batch)),
                "max_change": max_change.ravel(),
                "total": total.ravel(),
                "n_moving": n_active[tile_idx],
            }
        )


def _compute_final_values(
    batches: Iterator[pa.RecordBatch], sweeps: range, fill: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        tiles = TileBatch(batch)
        sweeper = _Sweeper(tiles, fill)
        last_sweep = (
            batch["sweeps"].fill_null(0).to_numpy()[tiles.owner[sweeper.moving]]
        )
        current = sweeper.values[sweeper.moving]
        for sweep in range(sweeps[0], last_sweep.max(initial=0) + 1):
            sweeper.values[sweeper.moving] = current = np.where(
                sweep <= last_sweep, sweeper.next_values(), current
            )
        yield tiles.rows(
            tiles.field("is_own"),
            {"value": sweeper.values[:-1], "is_missing": tiles.field("is_missing")},
        )
