"""Tests for isotherm extraction against a single-machine marching squares implementation."""

from collections import Counter
from itertools import product
from math import dist, hypot, isnan, nan, pi

import numpy as np
import pandas as pd
from pytest import approx

from starsieve.operators.grids.isotherms import (
    DEFAULT_LEVELS,
    isotherm_segments,
    summarize_isotherms,
)
from starsieve.plans.plates import plate_isotherms
from starsieve.settings import TILE_SIZE
from starsieve.workspace import setting
from tests.brute_force import Grid, iter_grids, connected_components
from tests.support import assert_same_rows
from tests.test_grids import CELL_SCHEMA


def reference_isotherms(grid: Grid, level: float) -> list[tuple]:
    def interpolate_crossing(edge: tuple) -> np.ndarray:
        start, end = edge
        return np.add(
            start,
            np.subtract(end, start) * (level - grid[start]) / (grid[end] - grid[start]),
        )

    segments = []
    for r, c in grid:
        top_left, top_right, bottom_left, bottom_right = corners = list(
            product((r, r + 1), (c, c + 1))
        )
        if not any(isnan(grid.get(corner, nan)) for corner in corners):
            hot_corners = [corner for corner in corners if grid[corner] >= level]
            edges = [
                (top_left, top_right),
                (top_left, bottom_left),
                (top_right, bottom_right),
                (bottom_left, bottom_right),
            ]
            crossed_edges = [
                (start, end)
                for start, end in edges
                if (start in hot_corners) != (end in hot_corners)
            ]
            if len(crossed_edges) == 4:
                segments += [
                    [edge for edge in edges if corner in edge] for corner in hot_corners
                ]
            elif crossed_edges:
                segments.append(crossed_edges)

    endpoint_counts = Counter(edge for segment in segments for edge in segment)
    lengths = Counter()
    for segment in segments:
        lengths[segment[0]] += dist(*map(interpolate_crossing, segment))
    rows = []
    for edges in connected_components(endpoint_counts, segments):
        (start, end), n_segments = edges[0], sum(map(endpoint_counts.get, edges)) // 2
        length = sum(lengths[edge] for edge in edges)
        rows.append(
            (
                level,
                *start,
                "c" if start[0] == end[0] else "r",
                n_segments,
                length,
                n_segments == len(edges),
            )
        )
    return rows


def make_cells_df(spark, grid: Grid):
    return spark.createDataFrame(
        [(1, 1, *cell, float(value)) for cell, value in grid.items()], CELL_SCHEMA
    )


def test_plate_isotherms_match_reference(spark, tables, sql, tmp_path):
    grids = iter_grids(sql("FROM plate_cells"))
    rows = [
        (*key, *row)
        for key, grid in grids
        for level in DEFAULT_LEVELS
        for row in reference_isotherms(grid, level)
    ]
    result = plate_isotherms(spark, tables, str(tmp_path))
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns))
    assert (
        spark.read.parquet(str(tmp_path / "segments")).count()
        == sum(row[6] for row in rows)
        > 0
    )


def test_handles_saddles_ties_and_missing_cells_across_tile_boundaries(spark):
    rng = np.random.default_rng(0)
    values = [0, 10, 15, 20, 31, nan]
    grid = {
        cell: rng.choice(values, p=[0.196] * 5 + [0.02])
        for cell in product(range(-7, 25), range(33))
    }
    grid = {cell: value for cell, value in grid.items() if rng.random() > 0.01}
    with setting(spark, TILE_SIZE.key, "5"):
        result = summarize_isotherms(
            isotherm_segments(
                make_cells_df(spark, grid).union(make_cells_df(spark, grid)),
                [10, 20, 99],
            )
        )
    rows = [
        (1, 1, *row)
        for level in (10.0, 20.0)
        for row in reference_isotherms(grid, level)
    ]
    actual = sorted(result.collect())
    assert actual == [
        (*row[:7], approx(row[7], abs=1e-9), row[8]) for row in sorted(rows)
    ]


def test_hot_disc_yields_one_closed_consistently_oriented_isotherm(spark):
    grid = {
        (r, c): 100 - hypot(r - 20.3, c - 19.6) for r, c in product(range(41), repeat=2)
    }
    with setting(spark, TILE_SIZE.key, "8"):
        segments = isotherm_segments(make_cells_df(spark, grid), [85])
    ((*_, length, is_closed),), rows = (
        summarize_isotherms(segments).collect(),
        segments.collect(),
    )
    assert is_closed and length == approx(2 * pi * 15, rel=0.002)
    assert sorted((row.from_r, row.from_c) for row in rows) == sorted(
        (row.to_r, row.to_c) for row in rows
    )
