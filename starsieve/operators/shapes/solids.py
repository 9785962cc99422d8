"""Fit box edges and ellipsoid semi-axes in the subspace of the top three principal components.

Principal components do not align with a box's edges: a cube's are arbitrary, and a slanted box's are orthogonal
while its edges are not. After whitening the three components, however, any box becomes a cube whose edges are
the directions of minimum kurtosis. One pass computes each group's 15 fourth moments, and the rotation is then
found from those alone, using Jacobi rotations as in independent component analysis (Comon, 1994).
"""

from collections.abc import Iterator
from itertools import combinations, combinations_with_replacement, product
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsieve.functions.numeric import double_sql
from starsieve.operators.arrays import lists_to_matrix, matrix_to_lists
from starsieve.operators.shapes.pca import EIGENVALUE_TIE_TOLERANCE, with_scores

# Kurtosis has several local minima over all rotations, so the search uses multiple random starts.
_NUM_STARTS = 24
_GROUPS_PER_SEARCH = 256

# The search converges when no kurtosis improves by more than this relative tolerance in a Jacobi sweep.
_CONVERGENCE_TOLERANCE = 1e-12

# After whitening, an ellipsoid is a ball with this squared radius.
_BALL_SQUARED_RADIUS = 5

# The surface is estimated from second moments weighted by this power of the squared radius, up to the cutoff.
_SURFACE_WEIGHT_POWER = 7
_SURFACE_CUTOFF = 1.5 * _BALL_SQUARED_RADIUS


def fit_box_edges(points: DataFrame, pcs: DataFrame, by: str) -> DataFrame:
    """Fit a box to each group, returning its ``n_points``, ``centroid`` and three ``edges``.

    Edges are sorted longest first, each with its largest entry positive. Along the edges, the points' coordinates
    are uncorrelated, have the variance of a uniform distribution over one edge, and have minimum ``kurtosis``:
    1.8 for a box and 15/7 for an ellipsoid. ``mean_kurtosis`` is the mean over all directions. Groups whose top
    three components do not span a unique subspace are omitted. ``pcs`` must be materialized.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _GROUPS_PER_SEARCH):
                chunk = batch[start : start + _GROUPS_PER_SEARCH]
                moments = _unpack_moment_tensors(chunk, order=4)
                rotations, kurtosis = minimize_kurtosis(moments)
                edges = _sort_and_orient_axes(
                    sqrt(12) * rotations @ _scaled_axes(chunk)
                )
                results = [
                    kurtosis,
                    np.einsum("giijj->g", moments) / 5,
                    matrix_to_lists(edges),
                ]
                yield pa.record_batch([*chunk.columns[:3], *results], schema.names)

    group_moments = _standardized_moments(points, pcs, by, order=4)
    schema = _build_output_schema(
        group_moments,
        "kurtosis double, mean_kurtosis double, edges array<array<double>>",
    )
    return group_moments.mapInArrow(fit_batches, schema)


def fit_ellipsoid_axes(points: DataFrame, pcs: DataFrame, by: str) -> DataFrame:
    """Fit a uniformly filled ellipsoid to each group, returning ``n_points``, ``centroid`` and three ``semi_axes``.

    The principal components give an initial estimate. Points near the surface then refine it, which halves the
    small-sample error. Omits the same groups as :func:`fit_box_edges`. ``pcs`` must be materialized.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            surface_moments = _unpack_moment_tensors(batch, order=2)
            anisotropy = (
                surface_moments
                / np.einsum("gii->g", surface_moments).clip(np.finfo(float).tiny)[
                    :, None, None
                ]
                - np.eye(3) / 3
            )
            correction = np.eye(3) + anisotropy * 15 / (
                2 * (2 * _SURFACE_WEIGHT_POWER + 5)
            )
            _, lengths, directions = np.linalg.svd(
                sqrt(_BALL_SQUARED_RADIUS) * correction @ _scaled_axes(batch),
                full_matrices=False,
            )
            semi_axes = _sort_and_orient_axes(lengths[:, :, None] * directions)
            yield pa.record_batch(
                [*batch.columns[:3], matrix_to_lists(semi_axes)], schema.names
            )

    weight = f"IF(r2 <= {_SURFACE_CUTOFF}, pow(r2, {_SURFACE_WEIGHT_POWER}), 0)"
    group_moments = _standardized_moments(points, pcs, by, order=2, weight=weight)
    schema = _build_output_schema(group_moments, "semi_axes array<array<double>>")
    return group_moments.mapInArrow(fit_batches, schema)


def minimize_kurtosis(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fourth-moment tensor, return the rotation whose rows minimise the mean fourth moment, and that mean.

    Rotating axes u and v by an angle a changes the sum of their fourth moments only through the term
    Re(E[(u + iv)^4] exp(-4ia)) / 4.
    """
    initial_rotations = np.linalg.qr(
        np.random.default_rng(0).normal(size=(_NUM_STARTS, 3, 3))
    ).Q
    rotations = np.tile(initial_rotations, (len(moments), 1, 1, 1))
    moment_matrices = moments.reshape(-1, 9, 9)

    def compute_fourth_moment(directions: np.ndarray) -> np.ndarray:
        outer_products = (directions[..., :, None] * directions[..., None, :]).reshape(
            len(moments), -1, 9
        )
        return (outer_products @ moment_matrices * outer_products).sum(axis=2)

    def compute_kurtosis() -> np.ndarray:
        return np.mean(
            [compute_fourth_moment(rotations[:, :, i]) for i in range(3)], axis=0
        )

    prev_kurtosis = np.inf
    kurtosis = compute_kurtosis()
    while (prev_kurtosis - kurtosis > _CONVERGENCE_TOLERANCE * kurtosis).any():
        for i, j in combinations(range(3), 2):
            plane = rotations[:, :, i] + 1j * rotations[:, :, j]
            plane *= np.exp(-0.25j * np.angle(-compute_fourth_moment(plane)))[..., None]
            rotations[:, :, i], rotations[:, :, j] = plane.real, plane.imag
        prev_kurtosis = kurtosis
        kurtosis = compute_kurtosis()
    return rotations[np.arange(len(kurtosis)), kurtosis.argmin(axis=1)], kurtosis.min(
        axis=1
    )


def _standardized_moments(
    points: DataFrame, pcs: DataFrame, by: str, order: int, weight: str = "1"
) -> DataFrame:
    """Compute the distinct ``moments`` of the top three scores, each standardised to unit population variance."""
    valid_pcs = pcs.filter(
        f"eigenvalues[2] - coalesce(get(eigenvalues, 3), 0) > {double_sql(EIGENVALUE_TIE_TOLERANCE)} * eigenvalues[0]"
    )
    moment_exprs = (
        f"avg({' * '.join(f'z{i}' for i in indices)} * weight)"
        for indices in combinations_with_replacement(range(3), order)
    )
    moments = (
        with_scores(points, valid_pcs, by, range(3), stored=True)
        .selectExpr(
            by,
            *(
                f"score{i} / sqrt(eigenvalue{i} * (n_points - 1) / n_points) AS z{i}"
                for i in range(3)
            ),
        )
        .selectExpr("*", "z0 * z0 + z1 * z1 + z2 * z2 AS r2")
        .withColumn("weight", F.expr(weight))
        .groupBy(by)
        .agg(F.expr(f"array({', '.join(moment_exprs)}) AS moments"))
    )
    return valid_pcs.select(
        by, "n_points", "centroid", "eigenvalues", "components"
    ).join(moments, by)


def _build_output_schema(group_moments: DataFrame, fields_ddl: str) -> StructType:
    return StructType(
        group_moments.schema.fields[:3] + StructType.fromDDL(fields_ddl).fields
    )


def _unpack_moment_tensors(batch: pa.RecordBatch, order: int) -> np.ndarray:
    distinct_indices = list(combinations_with_replacement(range(3), order))
    packed_positions = [
        distinct_indices.index(tuple(sorted(indices)))
        for indices in product(range(3), repeat=order)
    ]
    return lists_to_matrix(batch["moments"], len(distinct_indices))[
        :, packed_positions
    ].reshape(-1, *[3] * order)


def _scaled_axes(batch: pa.RecordBatch) -> np.ndarray:
    """Return each group's top three components, scaled by their population standard deviations."""
    width = len(batch["centroid"][0])
    n_points = batch["n_points"].to_numpy()[:, None]
    stddevs = np.sqrt(
        lists_to_matrix(batch["eigenvalues"], width) * (n_points - 1) / n_points
    )
    components = lists_to_matrix(batch["components"].flatten(), width).reshape(
        -1, width, width
    )
    return (stddevs[:, :, None] * components)[:, :3]


def _sort_and_orient_axes(vectors: np.ndarray) -> np.ndarray:
    vectors = np.take_along_axis(
        vectors,
        np.argsort(-np.linalg.norm(vectors, axis=2, keepdims=True), axis=1),
        axis=1,
    )
    return vectors * np.sign(
        np.take_along_axis(
            vectors, np.abs(vectors).argmax(axis=2, keepdims=True), axis=2
        )
    )
