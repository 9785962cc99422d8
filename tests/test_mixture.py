"""Tests for the Gaussian mixture model against a reference EM implementation and on synthetic clusters with outliers."""

import numpy as np
import pandas as pd

from starsieve.cli import main
from starsieve.operators.clustering.centers import Centers
from starsieve.operators.clustering.mixture import fit_mixture, label_by_mixture
from starsieve.plans.clusters import cluster_mixture_job
from starsieve.plans.clusters_sql import LABELLED_POINTS
from starsieve.sources.tables import table_path
from tests.support import assert_same_rows, fetch, to_matrix, make_points_df


def reference_mixture(points: np.ndarray, centers: np.ndarray) -> pd.DataFrame:
    n_dims = points.shape[1]
    means = np.array(centers, float)
    covariances, weights = [25 * np.eye(n_dims)] * len(means), np.full(
        len(means) + 1, 1 / (len(means) + 1)
    )

    def compute_weighted_densities() -> np.ndarray:
        columns = [
            np.full(len(points), 1 / np.maximum(np.ptp(points, axis=0), 1).prod())
        ]
        for mean, covariance in zip(means, covariances):
            mahalanobis_sq = (
                (points - mean) * np.linalg.solve(covariance, (points - mean).T).T
            ).sum(axis=1)
            columns.append(
                np.exp(-mahalanobis_sq / 2)
                / np.sqrt(np.linalg.det(2 * np.pi * covariance))
            )
        return np.column_stack(columns) * weights

    for n_iterations in range(1, 101):
        densities = compute_weighted_densities()
        previous_means = means.copy()
        responsibilities = densities / densities.sum(axis=1, keepdims=True)
        weights = responsibilities.mean(axis=0)
        for i, point_weights in enumerate(responsibilities.T[1:]):
            if point_weights.sum() >= 1e-9:
                means[i] = np.average(points, axis=0, weights=point_weights)
                covariances[i] = np.cov(
                    points.T, aweights=point_weights, bias=True
                ) + 1e-6 * np.eye(n_dims)
        if np.linalg.norm(means - previous_means, axis=1).max() <= 1e-4:
            break
    densities = compute_weighted_densities()
    labels = {
        "cluster_no": densities.argmax(axis=1) - 1,
        "membership": densities.max(axis=1) / densities.sum(axis=1),
    }
    return pd.DataFrame(
        labels | {"log_density": np.log(densities.sum(axis=1)), "rounds": n_iterations}
    )


def test_job_matches_reference_em_and_saved_model_reproduces_labels(
    spark, tables, sql, tmp_path
):
    points = sql(f"{LABELLED_POINTS} FROM points")
    centers = np.stack(
        sql("FROM center_sets WHERE center_set = 'rough_6' ORDER BY cluster_no").center
    )
    expected = pd.concat(
        [points.point_id, reference_mixture(to_matrix(points), centers)], axis=1
    )
    assert_same_rows(
        cluster_mixture_job(spark, tables, str(tmp_path)), expected, atol=1e-6
    )

    points_path = table_path(tables, "space_points")
    main(
        [
            "apply-mixture",
            str(tmp_path / "mixture"),
            points_path,
            str(tmp_path / "again"),
        ],
        spark,
    )
    for name, mask in (
        ("objects", expected.cluster_no >= 0),
        ("outliers", expected.cluster_no < 0),
    ):
        stored = fetch(spark.read.parquet(str(tmp_path / name)))
        assert sorted(stored.point_id) == sorted(expected.point_id[mask]) and mask.any()
        assert_same_rows(spark.read.parquet(str(tmp_path / "again" / name)), stored)


def test_recovers_elongated_cluster_and_leaves_empty_component_mean_unchanged(spark):
    rng = np.random.default_rng(0)
    groups = {
        -1: rng.uniform(0, 150, (40, 3)),
        0: rng.normal([80, 20, 20], [15, 1, 1], (2000, 3)),
    }
    groups[1] = rng.normal([20, 60, 60], [2, 2, 0], (100, 3))
    points = make_points_df(spark, groups)
    centers = [[75, 22, 18], [22, 58, 61], [900, 900, 900]]
    mixture, n_iterations = fit_mixture(points, Centers.numbered(centers))
    labelled = fetch(label_by_mixture(points, mixture)).sort_values(
        "point_id", ignore_index=True
    )
    assert (labelled.label == labelled.cluster_no).mean() > 0.998 and mixture.means[
        2
    ].tolist() == centers[2]
    expected = reference_mixture(to_matrix(labelled, width=3), centers)
    np.testing.assert_allclose(
        labelled.assign(rounds=n_iterations)[expected.columns], expected, atol=1e-6
    )
