"""Fill gaps of any width with the steady-state temperature field, with a guaranteed error bound.

Jacobi iteration needs O(width^2) sweeps to converge on a gap. Adding momentum (second-order Richardson
iteration) reduces that to O(width), which suits the many small gaps that a task solves in one batch.
Gaps larger than a tile are solved by multigrid, whose iteration count is nearly independent of their width.

A second field is solved alongside the temperature: the expected number of steps for a random walk to
exit the gap. Its maximum determines the momentum. By the maximum principle, it also converts a residual
into a bound on the true error, and iteration continues until that bound is within tolerance.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import finite_sql
from starsieve.operators.grids.accuracy import error_bound, has_converged
from starsieve.operators.grids.gaps import label_gaps
from starsieve.operators.grids.multigrid import solve_by_multigrid
from starsieve.operators.grids.stencil import (
    CELL_KEYS,
    CELL_SCHEMA,
    GRID_KEYS,
    NEIGHBOR_OFFSETS,
)
from starsieve.operators.grids.tiles import TileBatch, neighbor_sum
from starsieve.operators.skew import GroupSummary
from starsieve.settings import TASK_ROWS, TILE_SIZE
from starsieve.workspace import materialize

_EQUATION_COLUMNS = ["degree", "rim_sum"]
_STATE_COLUMNS = ["value", "steps", "value_before", "steps_before"]
_SOLUTION_SCHEMA = f"{CELL_SCHEMA}, value double, error_bound double"

# Number of sweeps a task runs before recomputing the error bound and the momentum.
_SWEEPS_PER_CHECK = 16


def fill_steady_state(cells: DataFrame, max_error: float = 0.01) -> DataFrame:
    """Compute each missing cell's ``filled_temperature``, within ``max_error`` of the exact steady state.

    At steady state, every missing cell equals the mean of its neighbours. A cell is ``fillable`` if its gap
    borders a known cell, and is left null otherwise. Gaps no larger than a tile are solved in batches
    within a single task; larger ones are tiled and distributed across tasks.

    ``error_bound`` is the bound achieved. It exceeds ``max_error`` only for temperatures so large that
    the measured residual reaches the limit of floating-point precision first.
    """
    if max_error <= 0:
        raise ValueError("The allowed error must be positive.")
    missing_cells = materialize(
        label_gaps(cells).selectExpr(
            *CELL_KEYS,
            "gap",
            *NEIGHBOR_OFFSETS,
            f"{' + '.join(f'double({side} IS NOT NULL)' for side in NEIGHBOR_OFFSETS)} AS degree",
            f"{' + '.join(f'IF({finite_sql(side)}, {side}, 0D)' for side in NEIGHBOR_OFFSETS)} AS rim_sum",
            f"{' + '.join(f'IF({finite_sql(side)}, 1, 0)' for side in NEIGHBOR_OFFSETS)} AS n_known",
        )
    )
    boundary_mean = F.expr("try_divide(sum(rim_sum), sum(n_known)) AS rim_mean")
    gaps = GroupSummary(
        missing_cells.groupBy("gap").agg(F.expr("count(*) AS n_cells"), boundary_mean),
        "n_cells",
    )
    missing_cells = gaps.attach(missing_cells, ["gap"])
    initial_state = missing_cells.filter("rim_mean IS NOT NULL").selectExpr(
        "*",
        "rim_mean AS value",
        "1D AS steps",
        "rim_mean AS value_before",
        "1D AS steps_before",
    )

    fits_in_task = F.col("n_cells") <= min(
        TILE_SIZE.of(cells) ** 2, TASK_ROWS.of(cells)
    )
    filled = (
        initial_state.filter(fits_in_task)
        .groupBy(*GRID_KEYS, "gap")
        .agg(
            F.collect_list(
                F.struct("r", "c", *_EQUATION_COLUMNS, *_STATE_COLUMNS)
            ).alias("cells")
        )
        .drop("gap")
        .mapInArrow(partial(_solve_whole_gaps, max_error=max_error), _SOLUTION_SCHEMA)
    )
    if not gaps.table.filter(~fits_in_task).filter("rim_mean IS NOT NULL").isEmpty():
        filled = filled.unionByName(
            solve_by_multigrid(initial_state.filter(~fits_in_task), max_error)
        )
    return filled.selectExpr(
        *CELL_KEYS, "true AS fillable", "value AS filled_temperature", "error_bound"
    ).unionByName(
        missing_cells.filter("rim_mean IS NULL").selectExpr(
            *CELL_KEYS, "false AS fillable"
        ),
        allowMissingColumns=True,
    )


class _LinearSystem:
    """Temperature and exit-time fields for a batch of missing cells, one column each, with a final zero padding row."""

    def __init__(self, gaps: TileBatch):
        value, steps, prev_value, prev_steps = (
            np.append(gaps.field(name), 0.0) for name in _STATE_COLUMNS
        )
        self.now = np.column_stack([value, steps])
        self.before = np.column_stack([prev_value, prev_steps])
        self.degree = gaps.field("degree")[:, None]
        self.inflow = np.column_stack([gaps.field("rim_sum"), self.degree])
        self.neighbors = gaps.neighbors()

    def sweep(
        self, cells: np.ndarray, n_sweeps: int, max_exit_time: np.ndarray | float
    ) -> np.ndarray:
        """Run ``n_sweeps`` sweeps over ``cells``, which must cover whole gaps, and return their Jacobi residuals."""
        local_idx = np.full(len(self.now), -1)
        local_idx[cells] = np.arange(len(cells))
        neighbors = local_idx[self.neighbors.take(cells, axis=1)]
        degree = self.degree[cells]
        rhs = self.inflow[cells]
        current = self.now[np.append(cells, -1)]
        previous = self.before[np.append(cells, -1)]

        spectral_radius = 1 - 1 / np.maximum(max_exit_time, 1)
        weight = np.reshape(
            2 / (1 + np.sqrt(1 - spectral_radius**2)), (-1, 1)
        ) * np.ones_like(rhs)
        update_weight = weight / degree
        previous_weight = 1 - weight
        for _ in range(n_sweeps):
            previous[:-1] *= previous_weight
            previous[:-1] += (neighbor_sum(current, neighbors) + rhs) * update_weight
            current, previous = previous, current

        self.now[cells], self.before[cells] = current[:-1], previous[:-1]
        return (neighbor_sum(current, neighbors) + rhs) / degree - current[:-1]


def _solve_whole_gaps(
    batches: Iterator[pa.RecordBatch], max_error: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        gaps = TileBatch(batch)
        system = _LinearSystem(gaps)
        unsolved = np.arange(len(gaps.owner))
        max_exit_time = 1.0
        n_sweeps = 0
        error_bounds = np.zeros(len(unsolved))
        while len(unsolved):
            residuals = system.sweep(unsolved, _SWEEPS_PER_CHECK, max_exit_time)
            n_sweeps += _SWEEPS_PER_CHECK
            gap_starts = np.flatnonzero(np.diff(gaps.owner[unsolved], prepend=-1))
            maxima = np.maximum.reduceat(
                np.abs([*system.now[unsolved, ::-1].T, *residuals.T]),
                gap_starts,
                axis=1,
            )
            gap_sizes = np.diff(gap_starts, append=len(unsolved))
            error_bounds[unsolved] = np.repeat(error_bound(maxima), gap_sizes)
            not_converged = np.repeat(
                ~has_converged(maxima, n_sweeps, max_error), gap_sizes
            )
            unsolved = unsolved[not_converged]
            max_exit_time = np.repeat(maxima[0], gap_sizes)[not_converged]
        yield gaps.rows(
            slice(None), {"value": system.now[:-1, 0], "error_bound": error_bounds}
        )
