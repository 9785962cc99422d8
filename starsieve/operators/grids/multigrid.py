"""Steady-state solver for gaps larger than a tile: conjugate gradients with one multigrid V-cycle per iteration.

Smoothing quickly removes high-frequency error, but barely reduces low-frequency error across a wide gap.
Each tile is therefore smoothed and its residual restricted to a coarser grid, recursively, until one task can
solve a whole gap. Each tile then applies the coarse-grid correction and is smoothed again. A tile's halo is
wide enough for both pre- and post-smoothing, so an iteration shuffles each level once.

Each gap has its own step size and is excluded from further iterations as soon as its error bound is met.
"""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.functions.numeric import finite_sql
from starsieve.operators.arrays import lists_to_matrix, matrix_to_lists
from starsieve.operators.grids.accuracy import error_bound, has_converged
from starsieve.operators.grids.conduction import ConductionSystem, dot, safe_divide
from starsieve.operators.grids.tiles import replicate_to_tiles, max_halo_width
from starsieve.operators.skew import GroupSummary
from starsieve.settings import TILE_SIZE
from starsieve.workspace import store, temporary_tables

# The temperature and the expected random walk length are solved together.
_FIELDS = ("value", "steps")
_INFLOWS, _MOVES, _CHANGES = (
    [f"{field}_{suffix}" for field in _FIELDS]
    for suffix in ("inflow", "move", "change")
)

# Aggregate function that derives each column of a coarse cell from its fine cells.
_COARSENING_AGGREGATES = {
    "top": "min",
    "left": "min",
    "bottom": "max",
    "right": "max",
} | dict.fromkeys(
    ["links_down", "links_across", "rim_down", "rim_across", *_INFLOWS], "sum"
)
_TILE_KEYS = ("gap", "tile_r", "tile_c")
_N_PEAKS, _N_PRODUCTS = 4, 4 * len(_FIELDS)


class _CycleConfig(NamedTuple):
    n_sweeps: (
        int  # smoothing sweeps before the coarse-grid correction, and again after it
    )
    scale: int  # coarsening factor: fine cells per side of a coarse cell

    @property
    def halo(self) -> int:
        return 2 * self.n_sweeps + 1


def solve_by_multigrid(missing: DataFrame, max_error: float) -> DataFrame:
    """Solve for each cell's ``value`` and ``error_bound``, given its ``gap``, neighbour values and initial ``value``."""
    n_sweeps = max((max_halo_width(missing) - 1) // 2, 1)
    config = _CycleConfig(n_sweeps, scale=max(n_sweeps // 7, 2))
    solved_dfs = []
    cells = _build_finest_level(missing)
    n_levels = _count_coarse_levels(missing, config)

    # Each iteration checkpoints its cells to shared storage, then deletes the previous iteration's tables.
    with ExitStack() as stack:
        for total_sweeps in count(2 * n_sweeps, 2 * n_sweeps):
            with stack.pop_all():
                checkpoint = stack.enter_context(temporary_tables(missing.sparkSession))
                corrections = checkpoint(_v_cycle(cells, config, n_levels))
            steps = GroupSummary(
                checkpoint(_steps(corrections, total_sweeps, max_error)),
                "n_cells",
                stored=True,
            )
            corrections = steps.attach(corrections, ["gap"])
            any_solved, all_solved = steps.table.selectExpr(
                "bool_or(is_solved)", "bool_and(is_solved)"
            ).first()
            if any_solved:
                solved = corrections.where("is_solved")
                solved_dfs.append(
                    store(
                        solved.select(
                            "gap.plate_id",
                            "gap.snapshot_no",
                            "r",
                            "c",
                            "value",
                            "error_bound",
                        )
                    )
                )
            if all_solved:
                return reduce(DataFrame.union, solved_dfs)
            cells = _apply_step(corrections.where("NOT is_solved")).select(
                *cells.columns
            )


def _build_finest_level(missing: DataFrame) -> DataFrame:
    def count_known_sql(*sides: str) -> str:
        return " + ".join(f"IF({finite_sql(side)}, 1D, 0D)" for side in sides)

    return missing.selectExpr(
        "gap",
        "r",
        "c",
        *(f"{axis} AS {bound}" for axis, bound in zip("rcrc", _COARSENING_AGGREGATES)),
        "double(isnan(below)) AS links_down",
        "double(isnan(to_right)) AS links_across",
        f"{count_known_sql('below', 'above')} AS rim_down",
        f"{count_known_sql('to_right', 'to_left')} AS rim_across",
        "rim_sum AS value_inflow",
        "degree AS steps_inflow",
        *_FIELDS,
        *(f"0D AS {name}" for name in _MOVES),
    )


def _count_coarse_levels(missing: DataFrame, config: _CycleConfig) -> int:
    """Return the number of coarse levels needed for the widest gap to fit in one tile."""
    spans = missing.groupBy("gap").agg(
        F.expr("greatest(max(r) - min(r), max(c) - min(c)) AS span")
    )
    (max_span,) = spans.agg(F.max("span")).first()
    return next(
        n for n in count(1) if max_span // config.scale**n < TILE_SIZE.of(missing)
    )


def _v_cycle(cells: DataFrame, config: _CycleConfig, n_levels: int) -> DataFrame:
    """Run one V-cycle over ``n_levels`` coarser grids and add the resulting corrections as ``*_change`` columns."""
    extra_cols = [f"double(NULL) AS {name}" for name in _CHANGES]
    if _FIELDS[0] in cells.columns:
        extra_cols += ["CAST(NULL AS array<double>) AS totals"]
    schema = cells.selectExpr("*", *extra_cols).schema
    if not n_levels:
        return cells.groupBy("gap").applyInArrow(_solve_gap, schema)

    coarse_schema = cells.select("gap", "r", "c", *_COARSENING_AGGREGATES).schema

    def restrict_tile(tile: pa.Table) -> pa.Table:
        return (
            _restrict(tile, config)
            if _has_owned_cells(tile)
            else _empty_table(coarse_schema)
        )

    def prolong_tile(tile: pa.Table, corrections: pa.Table) -> pa.Table:
        return (
            _prolong(tile, corrections, config)
            if _has_owned_cells(tile)
            else _empty_table(schema)
        )

    tiles = replicate_to_tiles(cells, config.halo).groupBy(*_TILE_KEYS)
    coarse = (
        tiles.applyInArrow(restrict_tile, coarse_schema)
        .groupBy("gap", "r", "c")
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in _COARSENING_AGGREGATES.items()
            )
        )
    )
    corrections = _v_cycle(coarse, config, n_levels - 1).select(
        "gap", "r", "c", *_CHANGES
    )
    return tiles.cogroup(
        replicate_to_tiles(corrections, config.halo, config.scale).groupBy(*_TILE_KEYS)
    ).applyInArrow(prolong_tile, schema)


def _steps(changed: DataFrame, swept: int, max_error: float) -> DataFrame:
    """Compute each gap's convergence status and the optimal combination of its correction and its previous step."""

    def evaluate_gaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_norms, products = np.split(
                lists_to_matrix(batch["totals"], _N_PEAKS + _N_PRODUCTS).T, [_N_PEAKS]
            )
            residual_dot, correction_energy, cross_energy, prev_step_energy = (
                products.reshape(4, len(_FIELDS), -1)
            )
            projection_coef = safe_divide(cross_energy, prev_step_energy)
            step_size = safe_divide(
                residual_dot, correction_energy - projection_coef * cross_energy
            )
            yield pa.record_batch(
                {
                    "gap": batch["gap"],
                    "n_cells": batch["n_cells"],
                    "is_solved": has_converged(max_norms, swept, max_error),
                    "error_bound": error_bound(max_norms),
                    "length": matrix_to_lists(step_size.T),
                    "overlap": matrix_to_lists(projection_coef.T),
                }
            )

    agg_exprs = (
        f"{'max' if i < _N_PEAKS else 'sum'}(get(totals, {i}))"
        for i in range(_N_PEAKS + _N_PRODUCTS)
    )
    gaps = changed.groupBy("gap").agg(
        F.expr("count(*) AS n_cells"),
        F.expr(f"array({', '.join(agg_exprs)}) AS totals"),
    )
    step_schema = StructType.fromDDL(
        "is_solved boolean, error_bound double, length array<double>, overlap array<double>"
    )
    return gaps.mapInArrow(
        evaluate_gaps,
        StructType(gaps.drop("totals").schema.fields + step_schema.fields),
    )


def _apply_step(cells: DataFrame) -> DataFrame:
    steps = {
        name: F.expr(f"length[{i}] * ({_CHANGES[i]} - overlap[{i}] * {name})")
        for i, name in enumerate(_MOVES)
    }
    fields = {
        field: F.col(field) + F.col(step_col)
        for field, step_col in zip(_FIELDS, _MOVES)
    }
    return cells.withColumns(steps).withColumns(fields)


def _compute_residual(system: ConductionSystem) -> np.ndarray:
    """Compute a tile's residual. Only the finest level stores a solution; coarser levels start each cycle from 0."""
    rhs = system.spread(_INFLOWS)
    return (
        rhs - system.outflow(system.spread(_FIELDS))
        if _FIELDS[0] in system.cells.column_names
        else rhs
    )


def _restrict(cells: pa.Table, config: _CycleConfig) -> pa.Table:
    """Pre-smooth a tile and aggregate its owned cells into coarse cells, with the residual as their inflow."""
    system = ConductionSystem(cells)
    r = cells["r"].to_numpy()
    c = cells["c"].to_numpy()
    _, residual = system.smooth(_compute_residual(system), config.n_sweeps)
    columns = {name: cells[name] for name in _COARSENING_AGGREGATES} | dict(
        zip(_INFLOWS, residual[:, *system.at])
    )
    for link_col, coords in (("links_down", r), ("links_across", c)):
        columns[link_col] = cells[link_col].to_numpy() * (
            (coords + 1) % config.scale == 0
        )
    owned = pa.table({"r": r // config.scale, "c": c // config.scale} | columns).filter(
        cells["is_own"]
    )
    coarse = owned.group_by(["r", "c"], use_threads=False).aggregate(
        list(_COARSENING_AGGREGATES.items())
    )
    return coarse.rename_columns(["r", "c", *_COARSENING_AGGREGATES]).add_column(
        0, "gap", cells["gap"][: len(coarse)]
    )


def _prolong(
    cells: pa.Table, coarse_corrections: pa.Table, config: _CycleConfig
) -> pa.Table:
    """Compute corrections for a tile's owned cells: redo pre-smoothing, add the coarse correction, then post-smooth."""
    system = ConductionSystem(cells)
    coarse_coords = np.array([coarse_corrections[axis].to_numpy() for axis in "rc"])
    origin = coarse_coords.min(axis=1, keepdims=True)
    coarse = np.zeros((len(_FIELDS), *np.ptp(coarse_coords, axis=1) + 1))
    coarse[:, *(coarse_coords - origin)] = [
        coarse_corrections[name].to_numpy() for name in _CHANGES
    ]

    residual = _compute_residual(system)
    correction, _ = system.smooth(residual, config.n_sweeps)
    correction[:, *system.at] += coarse[
        :, *([cells[axis].to_numpy() // config.scale for axis in "rc"] - origin)
    ]
    correction += system.smooth(residual - system.outflow(correction), config.n_sweeps)[
        0
    ]

    for name, values in zip(_CHANGES, correction[:, *system.at]):
        cells = cells.append_column(name, [values])
    owned = cells.filter(cells["is_own"]).drop_columns(["tile_r", "tile_c", "is_own"])
    if _FIELDS[0] not in owned.column_names:
        return owned
    stats = _compute_tile_stats(system, residual, correction)
    stats_on_first_row = pa.ListArray.from_arrays(
        np.minimum(np.arange(len(owned) + 1), 1) * len(stats), stats
    )
    return owned.append_column("totals", stats_on_first_row)


def _compute_tile_stats(
    system: ConductionSystem, residual: np.ndarray, correction: np.ndarray
) -> np.ndarray:
    """Compute the max norms for the error bound and the inner products for the next step, over owned cells only."""
    is_own = system.spread(["is_own"])
    prev_step = system.spread(_MOVES)
    max_norms = np.abs(
        np.vstack([system.spread(_FIELDS[::-1]), residual * system.inverse]) * is_own
    ).max(axis=(1, 2))
    flow = system.outflow(correction)
    pairs = (
        (correction, residual),
        (correction, flow),
        (prev_step, flow),
        (prev_step, system.outflow(prev_step)),
    )
    return np.append(max_norms, [dot(x * is_own, y) for x, y in pairs])


def _solve_gap(cells: pa.Table) -> pa.Table:
    system = ConductionSystem(cells)
    for name, values in zip(
        _CHANGES, system.solve(system.spread(_INFLOWS))[:, *system.at]
    ):
        cells = cells.append_column(name, [values])
    return cells


def _has_owned_cells(tile: pa.Table) -> bool:
    return bool(tile.num_rows and tile["is_own"].to_numpy().any())


def _empty_table(schema: StructType) -> pa.Table:
    return to_arrow_schema(schema).empty_table()
