"""Tests for the iterative grid operators against cell-by-cell reference implementations."""

from itertools import product
from math import isnan, nan

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starsieve.operators.grids import multigrid, steady
from starsieve.operators.grids.relaxation import grid_fill_gaps
from starsieve.operators.grids.steady import fill_steady_state
from starsieve.operators.grids.stencil import grid_smooth, find_hot_spots
from starsieve.operators.grids.summaries import grid_max_change
from starsieve.plans import plates
from starsieve.settings import TASK_ROWS, TILE_SIZE
from starsieve.workspace import setting
from tests.brute_force import (
    find_gap_regions,
    iter_grids,
    neighbors,
    relax,
    solve_steady_state,
)
from tests.support import assert_same_rows, fetch

CELL_SCHEMA = "plate_id long, snapshot_no long, r int, c int, temperature double"


def make_linear_plate(spark, height: int, width: int, is_missing=lambda r, c: False):
    cells = product(range(height), range(width))
    rows = [
        (1, 1, r, c, None if is_missing(r, c) else 1.0 + r + 3 * c) for r, c in cells
    ]
    return spark.createDataFrame(rows, CELL_SCHEMA)


@pytest.fixture(scope="module")
def grids(sql):
    return list(iter_grids(sql("FROM plate_cells")))


def assert_rows(result, rows: list[tuple], atol: float = 1e-9) -> None:
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns), atol)


def test_smoothing_leaves_linear_field_unchanged(spark):
    plate = make_linear_plate(spark, 3, 4)
    smoothed = grid_smooth(plate).withColumnRenamed("smoothed", "temperature")
    assert grid_max_change(plate, smoothed).collect() == [(1, 1, 12, 0.0, 0, 0)]
    assert find_hot_spots(plate, threshold=0).isEmpty()


def test_two_cell_gap_matches_hand_computed_values(spark):
    filled = grid_fill_gaps(
        make_linear_plate(spark, 3, 4, lambda r, c: r == 1 and c in (1, 2)),
        max_sweeps=500,
    )
    changes = [row.max_change for row in filled.history.orderBy("sweep").collect()]
    assert changes == [6.75, 1.6875, 0.421875, 0.10546875, 0.0263671875, 0.006591796875]
    cells = fetch(filled.cells).sort_values(["r", "c"])
    assert cells.temperature.tolist() == [
        1,
        4,
        7,
        10,
        2,
        4.998779296875,
        7.998046875,
        11,
        3,
        6,
        9,
        12,
    ]
    assert set(zip(cells.sweeps, cells.converged)) == {(6, True)}


def test_known_cells_get_grid_convergence_status_from_any_sweep_batch(
    spark, either_route
):
    gaps = {
        1: lambda r, c: False,
        2: lambda r, c: r == c == 2,
        3: lambda r, c: 0 < r < 3 and 0 < c < 3,
    }
    no_gap, small_gap, large_gap = (
        make_linear_plate(spark, 5, 5, gap).withColumn("plate_id", F.lit(n))
        for n, gap in gaps.items()
    )
    with setting(spark, TILE_SIZE.key, "32"):
        filled = grid_fill_gaps(
            no_gap.union(small_gap).union(large_gap).union(large_gap).coalesce(2),
            max_sweeps=50,
        )
    last_sweep = {
        row.plate_id: (row.sweep, row.max_change)
        for row in filled.history.orderBy("sweep").collect()
    }
    assert last_sweep[2][0] <= 8 < last_sweep[3][0]
    statuses = (
        filled.cells.groupBy("plate_id", "sweeps", "last_change", "converged")
        .count()
        .orderBy("plate_id")
    )
    assert statuses.collect() == [
        (1, None, None, None, 25),
        (2, *last_sweep[2], True, 25),
        (3, *last_sweep[3], True, 25),
    ]


def test_gap_fill(spark, tables, grids, either_route):
    rows = []
    for key, grid in grids:
        missing = [cell for cell, value in grid.items() if isnan(value)]
        filled, history = relax(grid | dict.fromkeys(missing, 0.0), missing, 50)
        rows += [
            (
                *key,
                *cell,
                filled[cell],
                len(history),
                history[-1][0],
                history[-1][0] <= 0.01,
            )
            for cell in missing
        ]
    assert_rows(plates.plate_gap_fill_job(spark, tables), rows)


def test_smoothing_history(spark, tables, grids, either_route):
    rows = []
    for key, grid in grids:
        known = {cell: value for cell, value in grid.items() if not isnan(value)}
        _, history = relax(
            known, [cell for cell in known if len(neighbors(known, cell)) == 4], 20
        )
        rows += [(*key, sweep, *metrics) for sweep, metrics in enumerate(history, 1)]
    assert_rows(plates.plate_smoothing_history(spark, tables), rows)


def test_gap_regions(spark, tables, grids, either_route):
    rows = [
        (
            *key,
            *min(gap),
            len(gap),
            len({r for r, _ in gap}),
            len({c for _, c in gap}),
            len(boundary),
        )
        for key, grid in grids
        for gap, boundary in find_gap_regions(grid)
    ]
    assert_rows(plates.plate_gap_regions(spark, tables), rows)


def test_steady_fill_is_within_error_bound(spark, tables, grids, either_route):
    rows = [
        (*key, *cell, bool(boundary), value)
        for key, grid in grids
        for gap, boundary in find_gap_regions(grid)
        for cell, value in zip(
            gap, solve_steady_state(grid, gap) if boundary else [nan] * len(gap)
        )
    ]
    assert_rows(plates.plate_steady_fill_approx(spark, tables), rows, atol=0.01)


def test_steady_fill_terminates_when_error_bound_is_below_double_precision(spark):
    strip = [(1, 1, 0, c, {0: 1e30, 40: 9.9e30}.get(c)) for c in range(41)]
    filled = fetch(fill_steady_state(spark.createDataFrame(strip, CELL_SCHEMA)))
    np.testing.assert_allclose(
        filled.filled_temperature, 1e30 + 8.9e30 * filled.c / 40, rtol=1e-12
    )
    assert filled.error_bound.between(0.01, 1e21).all()


def test_gap_larger_than_tile_is_solved_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(
        steady, "_solve_whole_gaps", lambda batches, max_error: iter(())
    )
    plate = make_linear_plate(spark, 40, 40, lambda r, c: 0 < r < 39 and 0 < c < 39)
    with setting(spark, TILE_SIZE.key, "36"):
        filled = fetch(fill_steady_state(plate))
    assert len(filled) == 38 * 38
    assert (
        (filled.filled_temperature - (1 + filled.r + 3 * filled.c)).abs().max()
        <= filled.error_bound.max()
        <= 0.01
    )


@pytest.fixture
def rounds(monkeypatch) -> list[int]:
    """Return a list that records one entry per multigrid iteration."""
    calls, original_steps = [], multigrid._steps
    monkeypatch.setattr(
        multigrid, "_steps", lambda *args: calls.append(1) or original_steps(*args)
    )
    return calls


def test_600_by_600_gap_converges_within_ten_iterations(spark, rounds):
    field_expr = (
        "50 + (r * r - c * c) / 9e3 + r * c / 8e3 + r * (r * r - 3 * c * c) / 1e7"
    )
    cells = spark.range(602 * 602).selectExpr(
        "1L AS plate_id", "1L AS snapshot_no", "id DIV 602 AS r", "id % 602 AS c"
    )
    filled = fill_steady_state(
        cells.selectExpr(
            "*", f"IF(r % 601 = 0 OR c % 601 = 0, {field_expr}, NULL) AS temperature"
        )
    )
    max_error_expr = f"max(abs(filled_temperature - ({field_expr})))"
    n_cells, error, bound = filled.selectExpr(
        "count(*)", max_error_expr, "max(error_bound)"
    ).first()
    assert n_cells == 600 * 600 and error <= bound <= 0.01 and 0 < len(rounds) <= 10


def test_multigrid_solves_irregular_gaps_with_barriers_and_free_boundaries(
    spark, rounds
):
    rng = np.random.default_rng(0)
    cells = [
        (r, c)
        for r, c in product(range(-5, 20), range(70))
        if rng.random() > 0.05 and (c != 30 or r > 15)
    ]
    irregular = {
        (r, c): rng.uniform(0, 100) if c in (0, 55) or rng.random() < 0.003 else nan
        for r, c in cells
    }
    strip = {(0, c): {0: 1e6, 150: 0.0}.get(c, nan) for c in range(300)}
    rows = [
        (1, snapshot_no, *cell, value)
        for snapshot_no, grid in enumerate((irregular, strip))
        for cell, value in grid.items()
    ]
    expected = [
        (1, snapshot_no, *cell, bool(boundary), value)
        for snapshot_no, grid in enumerate((irregular, strip))
        for gap, boundary in find_gap_regions(grid)
        for cell, value in zip(
            gap, solve_steady_state(grid, gap) if boundary else [nan] * len(gap)
        )
    ]
    with setting(spark, TILE_SIZE.key, "80"), setting(spark, TASK_ROWS.key, "100"):
        assert_rows(
            fill_steady_state(spark.createDataFrame(rows, CELL_SCHEMA)).drop(
                "error_bound"
            ),
            expected,
            atol=0.01,
        )
    assert 0 < len(rounds) <= 16


@pytest.mark.parametrize(("height", "width"), [(90, 120), (1, 1500)])
def test_steady_fill_restores_linear_field_across_wide_gap(spark, height, width):
    plate = make_linear_plate(
        spark,
        height,
        width,
        lambda r, c: 0 < c < width - 1 and (height == 1 or 0 < r < height - 1),
    )
    filled = fetch(fill_steady_state(plate, max_error=0.001))
    assert len(filled) == max(height - 2, 1) * (width - 2)
    np.testing.assert_allclose(
        filled.filled_temperature, 1 + filled.r + 3 * filled.c, rtol=0, atol=0.001
    )
