"""Exact distances from points to a figure, defined by a ``shape``, a ``center`` and these ``vectors``:

* ``line``: one vector from the centre to an endpoint. ``star``: one vector from the centre to each tip.
* ``box``: the three half-edges of a solid, possibly sheared. ``ellipsoid``: the three semi-axes of a solid.
* ``sphere``: any radius vector of a shell spanning all dimensions. ``unknown``: a zero vector (the centre only).
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import vector_columns
from starsieve.operators.arrays import to_matrix
from starsieve.operators.blocks import group_blocks
from starsieve.operators.skew import join_summary

_BISECTION_ITERATIONS = 64


def with_figure_distances(points: DataFrame, figures: DataFrame, by: str) -> DataFrame:
    """Return one row per point and figure in the same group, with the figure's ``shape`` and the ``distance`` to it.

    ``figures`` must also contain each group's ``n_points``.
    """
    coord_cols = vector_columns(points)
    input_cols = points.columns

    def compute_distances(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, rows, group_figures in zip(
                batch[by], batch["rows"], batch["figures"].to_pylist()
            ):
                rows = pa.RecordBatch.from_struct_array(rows.values)
                rows = rows.append_column(by, pa.repeat(key, len(rows))).select(
                    input_cols
                )
                coords = to_matrix(rows.select(coord_cols).columns)
                for shape, center, vectors in map(dict.values, group_figures):
                    distances = distance_to_figure(
                        shape, np.array(vectors), coords - center
                    )
                    yield pa.record_batch(
                        [*rows.columns, pa.repeat(shape, len(rows)), distances],
                        schema.names,
                    )

    schema = points.selectExpr(
        "*", "string(NULL) AS shape", "double(NULL) AS distance"
    ).schema.toNullable()
    figures_by_group = figures.groupBy(by, "n_points").agg(
        F.expr("collect_list(struct(shape, center, vectors)) AS figures")
    )
    return join_summary(
        group_blocks(points, by), figures_by_group, [by], "n_points"
    ).mapInArrow(compute_distances, schema)


def distance_to_figure(
    shape: str, vectors: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each point's shortest distance to the figure. ``offsets`` are the points relative to its centre."""
    if shape == "box":
        return _distance_to_box(vectors, offsets)
    if shape == "ellipsoid":
        return _distance_to_ellipsoid(vectors, offsets)
    if shape in ("line", "star"):
        return _distance_to_branches(
            [*vectors, *-vectors] if shape == "line" else vectors, offsets
        )
    return np.abs(_row_norms(offsets) - _row_norms(vectors))


def _distance_to_branches(tips: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    projections = (
        np.outer((offsets @ tip / (tip @ tip or 1)).clip(0, 1), tip) for tip in tips
    )
    return reduce(
        np.minimum, (_row_norms(offsets - projection) for projection in projections)
    )


def _distance_to_box(half_edges: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the minimum distance over all 27 regions of the box: its interior, faces, edges and corners."""
    min_distances = np.full(len(offsets), np.inf)
    for signs in map(np.array, product((-1, 0, 1), repeat=3)):
        free_edges = half_edges[signs == 0]
        residuals = offsets - signs @ half_edges
        np.minimum(
            min_distances,
            _row_norms(
                residuals
                - (residuals @ np.linalg.pinv(free_edges)).clip(-1, 1) @ free_edges
            ),
            out=min_distances,
        )
    return min_distances


def _distance_to_ellipsoid(semi_axes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the distance to the ellipsoid by bisecting on the Lagrange multiplier, which is 0 for interior points."""
    squared_lengths = np.square(semi_axes).sum(axis=1)
    dot_products = offsets @ semi_axes.T
    multiplier = np.zeros(len(offsets))
    step = _row_norms(dot_products)
    for _ in range(_BISECTION_ITERATIONS):
        step /= 2
        multiplier += step * (
            _row_norms(dot_products / (squared_lengths + (multiplier + step)[:, None]))
            > 1
        )
    return _row_norms(
        offsets - dot_products / (squared_lengths + multiplier[:, None]) @ semi_axes
    )


def _row_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
