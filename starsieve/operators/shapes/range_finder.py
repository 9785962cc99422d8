"""Truncated PCA for high-dimensional points, without forming a covariance matrix.

Uses a randomised range finder (Halko, Martinsson and Tropp, 2011) with block Krylov steps (Musco and Musco, 2015).
Each pass multiplies every group's covariance by a few trial vectors, summing over blocks of its points. The first
trial vectors are random, and later ones come from the residuals of the current estimates. Time and memory are
linear in the dimension, whereas :func:`~starsieve.operators.shapes.pca.cluster_pca` is quadratic.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import Coordinates
from starsieve.operators.arrays import matrix_to_lists, to_matrix
from starsieve.operators.blocks import group_blocks
from starsieve.operators.skew import GroupSummary
from starsieve.workspace import materialize, store, temporary_tables

# Pre-aggregate a group's partial sums in buckets of this many tasks, so no single task has to reduce them all.
_TASKS_PER_SUM = 512

# Maximum basis size retained between passes, as a multiple of the number of trial vectors.
_MAX_BASIS_BLOCKS = 3

# Relative tolerance below which residuals and variances are treated as floating-point error.
_ROUNDING_TOLERANCE = 1e-12

# ``basis`` holds the eigenvector estimates, ``image`` their covariance products, and ``trials`` the next trial vectors.
_STATE_SCHEMA = "n_points long, total_variance double, " + ", ".join(
    f"{name} array<double>"
    for name in ("centroid", "eigenvalues", "basis", "image", "trials")
)

_Row = dict[str, np.ndarray]


def leading_components(
    points: DataFrame,
    by: str,
    k: int = 3,
    oversampling: int = 10,
    tol: float = 5e-4,
    seed: int = 0,
) -> DataFrame:
    """Compute up to ``k`` leading principal components of each group.

    Returns one row per group with ``n_points``, ``centroid``, ``total_variance``, the unit ``components`` (largest
    loading positive), the ``eigenvalues`` (the exact sample variances along them), and the ``singular_values`` of
    the centred points. A group converges once the relative gain in explained variance from a pass is at most
    ``tol``. Groups with fewer than two distinct points are omitted.
    """
    if k < 1 or oversampling < 0 or tol <= 0:
        raise ValueError(
            "Expected at least one component, no negative oversampling and a positive tolerance."
        )
    coord_cols, width = Coordinates.of(points)
    n_trials = min(k + oversampling, width)
    converged = []
    with temporary_tables(points.sparkSession) as store_temp:
        blocks = materialize(group_blocks(points.select(by, *coord_cols), by))
        totals = _sum_partials(
            _map_rows(blocks, by, _compute_block_sums, "sums array<double>"), by
        )
        active = store_temp(
            _map_rows(totals, by, partial(_init_state, n_trials, seed), _STATE_SCHEMA)
        )
        while not converged or not active.isEmpty():
            trial_summary = GroupSummary(
                active.select(by, "n_points", "centroid", "trials"),
                "n_points",
                stored=True,
            )
            products = _sum_partials(
                _map_rows(
                    trial_summary.attach(blocks, [by]),
                    by,
                    _compute_scatter_products,
                    "sums array<double>",
                ),
                by,
            )
            state = store_temp(
                _map_rows(
                    active.join(products, by),
                    by,
                    partial(_refine_estimates, k, n_trials, tol),
                    _STATE_SCHEMA,
                )
            )
            converged.append(state.filter("size(trials) = 0 AND total_variance > 0"))
            active = state.filter("size(trials) > 0")
        components_sql = f"transform(sequence(0, {min(k, width) - 1}), i -> slice(basis, i * {width} + 1, {width}))"
        return store(
            reduce(DataFrame.union, converged)
            .withColumn("eigenvalues", F.slice("eigenvalues", 1, k))
            .selectExpr(
                by,
                "n_points",
                "centroid",
                "total_variance",
                "eigenvalues",
                "transform(eigenvalues, value -> sqrt((n_points - 1) * value)) AS singular_values",
                f"{components_sql} AS components",
            )
        )


def _compute_block_sums(rows: np.ndarray) -> _Row:
    return {"sums": np.append(len(rows), rows.sum(axis=0))}


def _compute_scatter_products(
    rows: np.ndarray, n_points: int, centroid: np.ndarray, trials: np.ndarray
) -> _Row:
    centered = rows - centroid
    return {
        "sums": np.append(
            np.square(centered).sum(),
            trials.reshape(-1, len(centroid)) @ centered.T @ centered,
        )
    }


def _init_state(n_trials: int, seed: int, sums: np.ndarray) -> _Row:
    trials = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(sums) - 1, n_trials))
    ).Q.T
    empty_estimates = dict.fromkeys(("eigenvalues", "basis", "image"), np.empty(0))
    group_stats = {
        "n_points": int(sums[0]),
        "total_variance": 0.0,
        "centroid": sums[1:] / sums[0],
    }
    return group_stats | empty_estimates | {"trials": trials}


def _refine_estimates(
    k: int, n_trials: int, tol: float, sums: np.ndarray, **state: np.ndarray
) -> _Row:
    """Refine the estimates with a Rayleigh-Ritz step and select the next trial vectors (none once converged)."""
    centroid = state["centroid"]
    sums = sums / max(state["n_points"] - 1, 1)
    basis = np.append(state["basis"], state["trials"]).reshape(-1, len(centroid))
    image = np.append(state["image"], sums[1:]).reshape(-1, len(centroid))
    eigvals, eigvecs = np.linalg.eigh(basis @ image.T)
    top_idx = np.argsort(-eigvals)[: _MAX_BASIS_BLOCKS * n_trials]
    eigvals = eigvals[top_idx].clip(0)
    basis = eigvecs.T[top_idx] @ basis
    image = eigvecs.T[top_idx] @ image
    signs = np.sign(
        np.take_along_axis(basis, np.abs(basis).argmax(axis=1, keepdims=True), axis=1)
    )

    _, singular_values, residual_basis = np.linalg.svd(
        (image - eigvals[:, None] * basis)[:n_trials], full_matrices=False
    )
    has_variance = sums[0] > _ROUNDING_TOLERANCE**2 * (centroid @ centroid)
    should_continue = (
        has_variance
        and eigvals[:k].sum() - state["eigenvalues"][:k].sum() > tol * eigvals[:k].sum()
    )
    residual_basis = residual_basis[
        (singular_values > _ROUNDING_TOLERANCE * eigvals[0]) & should_continue
    ]
    trials = np.linalg.qr(np.vstack([basis, residual_basis]).T).Q.T[len(basis) :]
    updates = {
        "eigenvalues": eigvals,
        "basis": signs * basis,
        "image": signs * image,
        "trials": trials,
    }
    return state | updates | {"total_variance": sums[0] * has_variance}


def _map_rows(
    rows: DataFrame, by: str, func: Callable[..., _Row], fields_ddl: str
) -> DataFrame:
    """Apply ``func`` to each row, passing every column except ``by`` as a keyword argument.

    Intended for a small number of large rows. Arrays are passed flat, and a block's points as a matrix.
    """

    def from_arrow(cell: pa.Scalar) -> np.ndarray | float:
        if not isinstance(cell, pa.ListScalar):
            return cell.as_py()
        return (
            to_matrix(cell.values.flatten())
            if isinstance(cell.values, pa.StructArray)
            else cell.values.to_numpy()
        )

    def to_arrow(value: np.ndarray | float) -> pa.Array:
        return (
            matrix_to_lists(value.reshape(1, value.size))
            if np.ndim(value)
            else pa.array([value])
        )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                result = func(
                    **{
                        name: from_arrow(batch[name][i])
                        for name in batch.column_names
                        if name != by
                    }
                )
                yield pa.record_batch(
                    {by: batch[by][i : i + 1]}
                    | {name: to_arrow(result[name]) for name in result}
                )

    return rows.mapInArrow(
        map_batches, f"{by} {rows.schema[by].dataType.simpleString()}, {fields_ddl}"
    )


def _sum_partials(partials: DataFrame, by: str) -> DataFrame:
    def sum_batches(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            cell.values.to_numpy() for batch in batches for cell in batch["sums"]
        )
        yield pa.record_batch(
            {by: pa.array(key[:1]), "sums": matrix_to_lists(total[None])}
        )

    task_buckets = partials.withColumn(
        "_tasks", F.expr(f"spark_partition_id() DIV {_TASKS_PER_SUM}")
    ).groupBy(by, "_tasks")
    return (
        task_buckets.applyInArrow(sum_batches, partials.schema)
        .groupBy(by)
        .applyInArrow(sum_batches, partials.schema)
    )
