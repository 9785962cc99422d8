"""Per-group principal component analysis (PCA), with derived statistics, projections and reconstructions.

Spark aggregates the covariances; NumPy only decomposes the resulting small matrices, in batches.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starsieve.functions.numeric import double_sql, null_to_nan_sql
from starsieve.functions.vectors import (
    Coordinates,
    difference_sql,
    dot_sql,
    squared_distance_sql,
    unpack_sql,
    vector_columns,
)
from starsieve.operators.arrays import lists_to_matrix, matrix_to_lists
from starsieve.operators.shapes.covariance import group_covariances
from starsieve.operators.skew import GroupSummary
from starsieve.workspace import materialize

# Tolerances relative to a group's largest eigenvalue. Eigenvalues below the first are treated as zero.
# Eigenvalues that differ by no more than the second are tied, so their eigenvectors are not unique.
ZERO_VARIANCE_TOLERANCE = 1e-9
EIGENVALUE_TIE_TOLERANCE = 1e-6

# Loadings this close in magnitude are treated as tied when choosing a component's sign.
_LOADING_TIE_TOLERANCE = 1e-12

_FACTORS_SCHEMA = (
    "eigenvalues array<double>, variance_shares array<double>, cumulative_shares array<double>, "
    "components array<array<double>>, determined array<boolean>"
)


class Svd(NamedTuple):
    """SVD factors of each centred group: ``left`` has one row per point, ``right`` one per component."""

    left: DataFrame
    right: DataFrame


def cluster_pca(points: DataFrame, by: str) -> DataFrame:
    """Run PCA on each group, returning one row with ``n_points``, ``centroid`` and per-component arrays.

    The arrays are ``eigenvalues`` (descending), their ``variance_shares`` and ``cumulative_shares``, the
    unit ``components`` (largest loading positive), and whether each direction is uniquely ``determined``.
    All of them are null for a group with fewer than two distinct points.
    """
    width = Coordinates.of(points).width
    covariances = group_covariances(points, by)

    def decompose_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passthrough_cols = {
                name: batch[name] for name in (by, "n_points", "centroid")
            }
            yield pa.record_batch(
                passthrough_cols | _decompose(batch["covariance"], width)
            )

    schema = StructType(
        covariances.drop("covariance").schema.fields
        + StructType.fromDDL(_FACTORS_SCHEMA).fields
    )
    return covariances.mapInArrow(decompose_batches, schema)


def moments_from_components(pcs: DataFrame, by: str, width: int) -> DataFrame:
    """Derive :func:`~starsieve.operators.shapes.profile.cluster_moments` from ``pcs`` without rescanning the points."""
    scatter = "coalesce((n_points - 1) * aggregate(eigenvalues, 0D, (total, value) -> total + value), 0)"
    return pcs.selectExpr(
        by, "n_points", *unpack_sql("centroid", "c", width), f"{scatter} AS scatter"
    )


def principal_components(pcs: DataFrame, by: str) -> DataFrame:
    """Explode :func:`cluster_pca` output to one row per ``component``. ``loadings`` is null where undetermined."""
    return pcs.selectExpr(
        "*", "explode(sequence(0, size(centroid) - 1)) AS i"
    ).selectExpr(
        by,
        "i + 1 AS component",
        "n_points",
        "eigenvalues[i] AS eigenvalue",
        "sqrt((n_points - 1) * eigenvalues[i]) AS singular_value",
        "variance_shares[i] AS variance_share",
        "cumulative_shares[i] AS cumulative_share",
        "IF(determined[i], components[i], NULL) AS loadings",
    )


def explained_variance(pcs: DataFrame, by: str) -> DataFrame:
    """Return each component's singular value and its individual and cumulative explained variance ratios."""
    return principal_components(pcs, by).select(
        by, "component", "singular_value", "variance_share", "cumulative_share"
    )


def intrinsic_dimension(pcs: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Add ``n_dimensions``, the fewest components that reach the variance threshold, and their ``explained_share``."""
    meets_threshold = (
        f"transform(cumulative_shares, share -> share >= {double_sql(threshold)})"
    )
    return pcs.selectExpr(
        "*", f"int(array_position({meets_threshold}, true)) AS n_dimensions"
    ).selectExpr("*", "get(cumulative_shares, n_dimensions - 1) AS explained_share")


def with_scores(
    points: DataFrame,
    pcs: DataFrame,
    by: str,
    wanted: Iterable[int],
    center: bool = True,
    stored: bool = False,
) -> DataFrame:
    """Add each point's ``distance`` to its centroid and a ``score<i>`` for each zero-based component in ``wanted``.

    The group's ``n_points``, ``eigenvalue<i>``, ``determined<i>`` and ``loading<i>_<axis>`` are also added.
    They are joined as scalar columns: with nested arrays, the generated code would exceed the JVM's JIT
    size limit and run ten times slower. Set ``stored`` if ``pcs`` is already materialized to avoid another copy.
    """
    coord_cols, wanted = vector_columns(points), list(wanted)
    mean_cols = [f"mean_{axis}" for axis in coord_cols]
    loading_cols = {i: [f"loading{i}_{axis}" for axis in coord_cols] for i in wanted}
    flattened_pcs = pcs.withColumn("flat", F.flatten("components")).selectExpr(
        by,
        "n_points",
        *(
            f"{null_to_nan_sql(f'centroid[{j}]')} AS {mean}"
            for j, mean in enumerate(mean_cols)
        ),
        *(f"eigenvalues[{i}] AS eigenvalue{i}" for i in range(len(coord_cols))),
        *(f"determined[{i}] <=> true AS determined{i}" for i in wanted),
        *(
            f"{null_to_nan_sql(f'get(flat, {flat_index})')} AS {name}"
            for i in wanted
            for flat_index, name in enumerate(loading_cols[i], i * len(coord_cols))
        ),
    )
    coord_exprs = difference_sql(coord_cols, mean_cols) if center else coord_cols
    points = points.withColumns(
        {axis: F.expr(null_to_nan_sql(axis)) for axis in coord_cols}
    )
    return (
        GroupSummary(flattened_pcs, "n_points", stored)
        .attach(points, [by])
        .selectExpr(
            "*",
            f"sqrt({squared_distance_sql(coord_cols, mean_cols)}) AS distance",
            *(f"{dot_sql(coord_exprs, loading_cols[i])} AS score{i}" for i in wanted),
        )
    )


def project_points(
    points: DataFrame, pcs: DataFrame, by: str, center: bool = False
) -> DataFrame:
    """Replace the coordinates with the projections ``pc1``, ``pc2``, ..., null for undetermined components."""
    coord_cols = vector_columns(points)
    return with_scores(points, pcs, by, range(len(coord_cols)), center).selectExpr(
        *points.drop(*coord_cols).columns,
        *(
            f"IF(determined{i}, score{i}, NULL) AS pc{i + 1}"
            for i in range(len(coord_cols))
        ),
    )


def cluster_svd(points: DataFrame, pcs: DataFrame, by: str) -> Svd:
    """Compute the singular value decomposition of each centred group from its principal components.

    The left factor ``u1``, ``u2``, ... is null for components that are undetermined or negligible.
    """
    coord_cols = vector_columns(points)
    pcs = materialize(pcs)
    left_exprs = (
        f"IF(determined{i} AND eigenvalue{i} > {double_sql(EIGENVALUE_TIE_TOLERANCE)} * eigenvalue0, "
        f"score{i} / sqrt((n_points - 1) * eigenvalue{i}), NULL) AS u{i + 1}"
        for i in range(len(coord_cols))
    )
    return Svd(
        with_scores(points, pcs, by, range(len(coord_cols))).selectExpr(
            *points.drop(*coord_cols).columns, *left_exprs
        ),
        principal_components(pcs, by).select(
            by, "component", "singular_value", "loadings"
        ),
    )


def reconstruct_points(
    points: DataFrame, pcs: DataFrame, by: str, rank: int = 3
) -> DataFrame:
    """Project each point onto the affine subspace of its group's top ``rank`` components and add the ``residual``.

    The results are null where tied eigenvalues leave that subspace undetermined.
    """
    coord_cols = vector_columns(points)
    if not 0 < rank < len(coord_cols):
        raise ValueError(f"The rank must lie strictly between 0 and {len(coord_cols)}.")
    dropped_components = range(rank, len(coord_cols))
    score_cols = [f"score{i}" for i in dropped_components]
    output_exprs = {
        axis: f"{axis} - {dot_sql(score_cols, [f'loading{i}_{axis}' for i in dropped_components])}"
        for axis in coord_cols
    }
    output_exprs["residual"] = f"sqrt({dot_sql(score_cols, score_cols)})"
    is_unique = f"eigenvalue{rank - 1} - eigenvalue{rank} > {double_sql(EIGENVALUE_TIE_TOLERANCE)} * eigenvalue0"
    return with_scores(points, pcs, by, dropped_components).selectExpr(
        *points.drop(*coord_cols).columns,
        *(
            f"IF({is_unique}, {expr}, NULL) AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def _decompose(packed_covariances: pa.ListArray, width: int) -> dict[str, pa.Array]:
    upper = np.zeros((len(packed_covariances), width * (width + 1) // 2))
    upper[packed_covariances.is_valid().to_numpy(zero_copy_only=False)] = (
        lists_to_matrix(packed_covariances, upper.shape[1])
    )
    upper[~np.isfinite(upper).all(axis=1)] = 0
    matrices = np.zeros((len(upper), width, width))
    matrices[:, *np.triu_indices(width)] = upper

    eigvals, eigvecs = np.linalg.eigh(matrices, UPLO="U")
    eigvals = eigvals[:, ::-1]
    components = eigvecs.transpose(0, 2, 1)[:, ::-1]
    max_eigval = eigvals[:, :1]
    is_degenerate = max_eigval[:, 0] <= 0
    eigvals = np.where(eigvals < ZERO_VARIANCE_TOLERANCE * max_eigval, 0.0, eigvals)

    has_eigengap = np.pad(
        eigvals[:, :-1] - eigvals[:, 1:] > EIGENVALUE_TIE_TOLERANCE * max_eigval,
        ((0, 0), (1, 1)),
        constant_values=True,
    )
    magnitudes = np.abs(components)
    max_loading_idx = (
        magnitudes >= magnitudes.max(axis=2, keepdims=True) - _LOADING_TIE_TOLERANCE
    ).argmax(axis=2, keepdims=True)
    cumulative_variance = eigvals.cumsum(axis=1)
    total_variance = np.where(is_degenerate, 1.0, cumulative_variance[:, -1])[:, None]
    factors = {
        "eigenvalues": eigvals,
        "variance_shares": eigvals / total_variance,
        "cumulative_shares": cumulative_variance / total_variance,
        "components": components
        * np.sign(np.take_along_axis(components, max_loading_idx, axis=2))
        + 0.0,
        "determined": has_eigengap[:, :-1] & has_eigengap[:, 1:],
    }
    return {
        name: matrix_to_lists(factor, null=is_degenerate)
        for name, factor in factors.items()
    }
