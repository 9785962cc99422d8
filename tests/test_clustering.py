"""Tests for cluster assignment and k-means fitting."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pytest import approx

from starsieve.operators.clustering.assignment import assign_clusters, drop_outliers
from starsieve.operators.clustering.centers import Centers, nearest_center
from starsieve.operators.clustering.kmeans import (
    fit_kmeans,
    fit_kmeans_range,
    kmeans_cost_curve,
    mark_elbow,
)
from starsieve.operators.clustering.quality import silhouette
from starsieve.plans import clusters
from starsieve.plans.clusters_sql import LABELLED_POINTS
from starsieve.plans.files_sql import PARSED_POINT_LINES
from starsieve.plans.streams import stream_kmeans_update
from tests.awkward_rows import BOX, LINE, SHELL
from tests.brute_force import Shape, cluster_means, lloyd, best_kmeans_cost, nearest
from tests.support import (
    assert_same_rows,
    fetch,
    to_matrix,
    physical_plan,
    make_points_df,
)

lattice_points = arrays(
    float, st.tuples(st.integers(1, 30), st.just(3)), elements=st.integers(-3, 3)
)


@pytest.fixture(scope="module")
def cloud(sql) -> pd.DataFrame:
    return sql(
        f"{LABELLED_POINTS} SELECT *, received_at::DATE AS received_on FROM points ORDER BY received_on"
    )


@pytest.fixture(scope="module")
def random_start(sql) -> np.ndarray:
    return np.stack(
        sql("FROM center_sets WHERE center_set = 'random_6' ORDER BY cluster_no").center
    )


def expected_center_rows(points: np.ndarray, centers: np.ndarray) -> list[tuple]:
    labels, costs = nearest(points, centers)
    return [
        (i, *center, (labels == i).sum(), costs[labels == i].sum())
        for i, center in enumerate(centers)
    ]


@settings(deadline=None, database=None)
@given(lattice_points, lattice_points, st.sampled_from([0, 1e9]))
def test_nearest_center_tie_breaking_matches_exact_distances(points, centers, offset):
    np.testing.assert_array_equal(
        nearest_center(points + offset, centers + offset), nearest(points, centers)[0]
    )


@pytest.mark.parametrize(
    ("n_centers", "uses_python"), [(1, False), (5, False), (50, True)]
)
def test_assign_clusters_breaks_ties_by_lowest_cluster_number(
    spark, n_centers, uses_python
):
    rng = np.random.default_rng(0)
    points = rng.integers(-3, 4, (200, 2))
    centers = rng.integers(-2, 3, (n_centers, 2)).astype(float)
    assigned_df = assign_clusters(
        make_points_df(spark, {0: points}), Centers(np.arange(n_centers) * 10, centers)
    )
    assert ("ArrowEvalPython" in physical_plan(assigned_df)) == uses_python
    labels, costs = nearest(points, centers)
    actual = (
        assigned_df.orderBy("point_id")
        .select("cluster_no", "squared_distance")
        .collect()
    )
    assert actual == list(zip(labels * 10, costs))


def test_drop_outliers_checks_only_first_three_axes(spark):
    points_df = make_points_df(
        spark, {0: [[90, 0, 0, 0], [0, 0, 90.0001, 0], [-500, 0, 0, 500]]}
    )
    assert sorted(row.point_id for row in drop_outliers(points_df).collect()) == [0, 2]


def test_kmeans_recovers_synthetic_clusters_regardless_of_partitioning(spark):
    groups = {
        i: points + [0, 0, 0, 1000 * i, 0, 0]
        for i, points in enumerate((np.tile(BOX, (200, 1)), SHELL, LINE))
    }
    points_df = make_points_df(spark, groups)
    centers = fit_kmeans(points_df, 3).centers.coordinates
    np.testing.assert_allclose(
        centers[centers[:, 3].argsort()],
        [points.mean(axis=0) for points in groups.values()],
    )
    repartitioned_centers = fit_kmeans(points_df.repartition(3), 3).centers.coordinates
    np.testing.assert_allclose(
        np.sort(repartitioned_centers, axis=0), np.sort(centers, axis=0)
    )


def test_kmeans_returns_fewer_centers_when_k_exceeds_distinct_points(spark):
    points_df = make_points_df(spark, {0: [[0.1, 0.7]] * 3000 + [[5, 5]]})
    np.testing.assert_allclose(
        fit_kmeans(points_df, 6).centers.coordinates, [[0.1, 0.7], [5, 5]]
    )


def test_silhouette_matches_pairwise_reference(spark):
    points = np.vstack(
        [np.random.default_rng(0).normal(size=(80, 2)), [[40, 40]], [[-30, 0]] * 3]
    )
    centers = np.array([[-1.0, 0], [1, 0], [1, 0], [40, 41], [-31, 0], [500, 500]])
    labels, _ = nearest(points, centers)
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    scores = []
    for label, row in zip(labels, squared_distances):
        n_other_members = (labels == label).sum() - 1
        a = row[labels == label].sum() / max(n_other_members, 1)
        b = min(
            row[labels == other_label].mean() for other_label in set(labels) - {label}
        )
        scores.append((b - a) / max(a, b) if n_other_members else 0)
    actual_df = silhouette(
        make_points_df(spark, {0: points}), {"given": Centers.numbered(centers)}
    )
    assert actual_df.collect() == [("given", 4, approx(np.mean(scores)))]


def test_refined_centers_match_lloyds_algorithm(spark, tables, cloud, random_start):
    centers, n_iterations = lloyd(to_matrix(cloud), random_start)
    result = clusters.kmeans_refine_centers(spark, tables)
    expected_rows = [
        (*row, n_iterations) for row in expected_center_rows(to_matrix(cloud), centers)
    ]
    assert_same_rows(result, pd.DataFrame(expected_rows, columns=result.columns))


def test_kmeans_fit_converges_to_near_optimal_cost(spark, tables, cloud):
    points = to_matrix(cloud)
    result = fetch(clusters.kmeans_fit(spark, tables)).sort_values("cluster_no")
    centers = to_matrix(result, "c")
    assert len(centers) == 6
    assert_same_rows(
        result,
        pd.DataFrame(expected_center_rows(points, centers), columns=result.columns),
    )
    assert (
        result.cost.sum() <= 1.001 * nearest(points, lloyd(points, centers)[0])[1].sum()
    )
    assert result.cost.sum() <= 1.1 * best_kmeans_cost(points, 6)


def test_cost_curve_is_near_optimal_for_every_k(spark, tables, cloud):
    points = to_matrix(cloud)
    curve = fetch(clusters.kmeans_cost_curve(spark, tables)).groupby("k")
    assert curve.cluster_no.agg(sorted).to_dict() == {
        k: list(range(k)) for k in range(1, 15)
    }
    np.testing.assert_allclose(
        to_matrix(curve.get_group(1), "c"), [points.mean(axis=0)]
    )
    for k, rows in curve:
        assert set(rows.n_total) == {len(points)}
        np.testing.assert_allclose(
            rows.total_cost, nearest(points, to_matrix(rows, "c"))[1].sum()
        )
        assert rows.total_cost.max() <= 1.15 * best_kmeans_cost(points, k)


def test_elbow_matches_true_cluster_count(spark):
    rng = np.random.default_rng(0)
    points_df = make_points_df(
        spark,
        {i: rng.normal(rng.uniform(0, 100, 6), 2, (20 + 30 * i, 6)) for i in range(5)},
    )
    curve_df = mark_elbow(
        kmeans_cost_curve(spark, fit_kmeans_range(points_df, range(1, 9)))
    )
    assert [row.k for row in curve_df.where("is_elbow").collect()] == [5]


def test_elbow_query_marks_largest_drop_in_cost_savings(spark, tables):
    curve = fetch(clusters.kmeans_elbow(spark, tables)).set_index("k").sort_index()
    np.testing.assert_allclose(curve.saving, -curve.total_cost.pct_change())
    assert curve.index[curve.is_elbow].tolist() == [curve.saving.diff(-1).idxmax()]


def test_geometry_report_matches_reference_pca_for_fitted_centers(spark, tables, sql):
    report = fetch(clusters.cluster_geometry_job(spark, tables)).sort_values(
        ["cluster_no", "i"]
    )
    points = to_matrix(sql(f"FROM ({PARSED_POINT_LINES}) WHERE status = 'ok'"))
    centers = report.model_center.to_numpy().reshape(6, 6)
    assert nearest(points, centers)[1].sum() <= 1.1 * best_kmeans_cost(points, 6)

    inliers = points[(points[:, :3] <= 90).all(axis=1)]
    labels, _ = nearest(inliers, centers)
    expected_rows = []
    for cluster_no, center in enumerate(centers):
        pca = Shape(inliers[labels == cluster_no])
        for i in range(6):
            metrics = (
                pca.centroid[i],
                pca.shares[i],
                pca.extents[i],
                pca.distances.mean(),
                pca.distances.std(),
            )
            expected_rows.append((cluster_no, i + 1, center[i], pca.n, *metrics))
    assert_same_rows(
        report, pd.DataFrame(expected_rows, columns=report.columns), atol=1e-7
    )


def test_streaming_centers_equal_cumulative_cluster_means(
    spark, tables, cloud, random_start
):
    centers, labels, expected_rows = random_start, np.empty(0, dtype=int), []
    for day, batch in cloud.groupby("received_on"):
        labels = np.append(labels, nearest(to_matrix(batch), centers)[0])
        centers = cluster_means(to_matrix(cloud)[: len(labels)], labels, centers)
        expected_rows += [
            (day, i, (labels == i).sum(), *center) for i, center in enumerate(centers)
        ]
    result = stream_kmeans_update(spark, tables)
    assert_same_rows(result, pd.DataFrame(expected_rows, columns=result.columns))
