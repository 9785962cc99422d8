"""Tests for shape metrics and classification on known geometries, sampling, and approximate quantiles."""

import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F
from pytest import approx

from starsieve.functions.vectors import orientation_angles, normalize_vector
from starsieve.operators.shapes.covariance import group_covariances
from starsieve.operators.shapes.geometry import cluster_shape_report
from starsieve.operators.shapes.naming import classify_shapes
from starsieve.operators.shapes.pca import cluster_pca, cluster_svd
from starsieve.operators.shapes.profile import distance_histogram, sphere_radius
from starsieve.operators.shapes.views import scatter_sample
from starsieve.plans import clusters, objects
from starsieve.plans.clusters_sql import WITHIN_TRIM_LIMITS, LABELLED_POINTS
from starsieve.plans.objects_sql import CENTERED_POINTS, CENTROIDS, OBJECT_POINTS
from starsieve.workspace import materialize
from tests.awkward_rows import BOX, CENTRE, LINE, SHELL
from tests.support import (
    assert_same_rows,
    fetch,
    to_matrix,
    physical_plan,
    make_points_df,
)

SHAPES = ("line", "star", "sphere", "cube", "ellipsoid", "slanted box")


def random_rotation(rng: np.random.Generator) -> np.ndarray:
    return np.linalg.qr(rng.normal(size=(6, 6)))[0]


def generate_shape_points(shape: str, n: int, rng: np.random.Generator) -> np.ndarray:
    """Generate a noisy shape with random proportions, scale, rotation and offset, including one outlier."""

    def random_unit_vectors(dim: int) -> np.ndarray:
        vectors = rng.normal(size=(n, dim))
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    axis_scales = [1, rng.uniform(0.5, 0.8), rng.uniform(0.3, 0.45)]
    base_points = {
        "line": rng.uniform(-1, 1, (n, 1)),
        "star": np.eye(6)[rng.integers(0, 6, n)] * rng.uniform(-1, 1, (n, 1)),
        "sphere": random_unit_vectors(rng.choice([3, 6])),
        "cube": rng.uniform(-1, 1, (n, 3)),
        "ellipsoid": random_unit_vectors(3)
        * rng.random((n, 1)) ** (1 / 3)
        * axis_scales,
        "slanted box": rng.uniform(-1, 1, (n, 3))
        * axis_scales
        @ np.array([[1, 0, 0], [0.4, 1, 0], [0.2, 0.4, 1]]),
    }[shape]
    points = np.pad(base_points, ((0, 0), (0, 6 - base_points.shape[1]))) + rng.normal(
        0, 0.02, (n, 6)
    )
    points[0] = 6 * random_unit_vectors(6)[0]
    return points @ random_rotation(rng) * rng.uniform(1, 30) + rng.uniform(0, 1000, 6)


def test_shape_report_for_box_shell_and_line(spark):
    rotated_box = (BOX - CENTRE) @ random_rotation(np.random.default_rng(0)) + 1e5
    points = make_points_df(
        spark, {"box": BOX, "turned": rotated_box, "shell": SHELL, "line": LINE}
    )
    report = {row.label: row for row in cluster_shape_report(points, "label").collect()}

    for box in (report["box"], report["turned"]):
        assert box.variance_shares == approx([9 / 14, 4 / 14, 1 / 14, 0, 0, 0])
        assert (box.n_dimensions, box.extents) == (3, approx([6, 4, 2]))
        assert (box.distance_mean, box.distance_std) == approx((14**0.5, 0), abs=1e-9)
        assert (box.volume_sv, box.volume_1sigma) == approx((568.689016, 30.706321))
    assert (report["box"].centroid, report["box"].tilt) == (
        approx(CENTRE),
        approx(0, abs=1e-5),
    )

    shell, line = report["shell"], report["line"]
    assert (shell.n_dimensions, shell.extents, shell.tilt) == (6, [None] * 3, None)
    assert (shell.distance_mean, shell.distance_std) == approx((4.615385, 1.332347))
    assert (line.n_dimensions, line.extents, line.volume_sv) == (
        1,
        [approx(28), None, None],
        0,
    )
    assert (line.components[0], line.tilt) == (
        approx(np.array([2, 3, 6, 0, 0, 0]) / 7),
        approx(31.002719),
    )


def test_sphere_radius_excludes_points_at_centroid(spark):
    points = make_points_df(spark, {"shell": SHELL, "line": LINE, "dot": [CENTRE] * 2})
    assert dict(sphere_radius(points, "label").collect()) == {
        "shell": approx(5),
        "line": approx(10.5),
        "dot": None,
    }


def test_histogram_edges(spark):
    points = make_points_df(
        spark, {"spread": np.c_[[0, 1, -1, 2, -2, 4, -4]], "equal": np.c_[[5, -5]]}
    ).coalesce(1)
    bins = (
        fetch(distance_histogram(points, "label", bins=3))
        .sort_values("bin_no")
        .groupby("label")
    )
    assert bins.n_points.agg(list).to_dict() == {
        "spread": [3, 2, 2],
        "equal": [0, 2, 0],
    }
    assert (bins.bin_low.min()["equal"], bins.bin_high.max()["equal"]) == (4.5, 5.5)


def test_svd_reconstructs_centered_points(spark):
    cloud = np.random.default_rng(0).normal(size=(40, 4)) * [4, 3, 2, 1] + 50
    points = make_points_df(spark, {0: cloud})
    left, right = map(fetch, cluster_svd(points, cluster_pca(points, "label"), "label"))
    scaled = (
        to_matrix(left.sort_values("point_id"), "u", 4)
        * right.singular_value.to_numpy()
    )
    np.testing.assert_allclose(
        scaled @ np.stack(right.loadings), cloud - cloud.mean(axis=0), atol=1e-9
    )


def test_high_dimensional_covariance_is_stable_with_large_offset(spark):
    cloud = np.random.default_rng(0).normal(size=(300, 12)) + 1e7
    points = make_points_df(
        spark, {"cloud": cloud, "equal": [cloud[0]] * 50}
    ).repartition(7)
    actual = {row.label: row for row in group_covariances(points, "label").collect()}
    np.testing.assert_allclose(
        actual["cloud"].covariance, np.cov(cloud.T)[np.triu_indices(12)], atol=1e-8
    )
    assert (actual["equal"].n_points, actual["equal"].covariance) == (50, None)


def test_zero_vector_has_null_direction_and_angles(spark):
    vectors = spark.createDataFrame([([0.0, -2.0],), ([0.0, 0.0],)], "v array<double>")
    actual = vectors.select(
        normalize_vector(F.col("v")), orientation_angles(F.col("v"))
    ).collect()
    assert actual == [([0, -1], [90, 180]), ([None, None], [None, None])]


def test_classifies_synthetic_shapes(spark):
    rng = np.random.default_rng(5)
    cases = list(product(SHAPES, (50, 300), range(20)))
    groups = {
        i: generate_shape_points(shape, n, rng) for i, (shape, n, _) in enumerate(cases)
    } | {-1: BOX, -2: [CENTRE] * 30}
    predicted = dict(
        classify_shapes(make_points_df(spark, groups), "label")
        .select("label", "shape")
        .collect()
    )
    assert predicted[-1] == predicted[-2] == "unknown"
    for size, min_accuracy in ((50, 0.85), (300, 0.97)):
        assert (
            np.mean(
                [
                    predicted[i] == shape
                    for i, (shape, n, _) in enumerate(cases)
                    if n == size
                ]
            )
            >= min_accuracy
        )


def test_distinguishes_solid_sphere_from_cube_with_few_points(spark):
    rng = np.random.default_rng(0)
    cubes = [rng.uniform(-1, 1, (400, 3)) for _ in range(80)]
    clouds = [cube[np.linalg.norm(cube, axis=1) < 1] for cube in cubes[:40]] + cubes[
        40:
    ]
    groups = {
        i: np.pad(cloud[:100], ((0, 0), (0, 3))) @ random_rotation(rng)
        for i, cloud in enumerate(clouds)
    }
    predicted = fetch(
        classify_shapes(make_points_df(spark, groups), "label")
    ).sort_values("label")["shape"]
    assert (predicted[:40] == "sphere").mean() >= 0.85 and (
        predicted[40:] == "cube"
    ).mean() >= 0.85


def test_precomputed_pca_gives_same_classification_and_metrics(spark):
    rng = np.random.default_rng(0)
    cloud = np.vstack(
        [rng.normal(size=(200, 6)) * [9, 5, 3, 0.1, 0.1, 0.1], [[90] * 6]]
    )
    points = make_points_df(
        spark, {"cloud": cloud, "dot": [[1] * 6] * 12, "lone": [[2] * 6]}
    )
    actual = classify_shapes(
        points, "label", stored_pcs=materialize(cluster_pca(points, "label"))
    )
    expected = sorted(classify_shapes(points, "label").collect())
    assert sorted(actual.collect()) == [approx(tuple(row)) for row in expected]


def test_min_points_for_classification_is_configurable(spark):
    assert (
        classify_shapes(
            make_points_df(spark, {0: LINE}), "label", fewest_points=3
        ).first()["shape"]
        == "line"
    )


def test_classifies_most_objects_with_enough_points(spark, tables, sql):
    classified = fetch(objects.object_shape_naming(spark, tables))
    assert_same_rows(
        classified[["object_id", "n_points"]], sql(CENTROIDS)[["object_id", "n_points"]]
    )
    assert classified["shape"][classified.n_points >= 30].isin(SHAPES).mean() >= 0.8


def test_cluster_classification_uses_all_points_within_trim_limits(spark, tables, sql):
    classified = fetch(clusters.cluster_shape_naming(spark, tables))
    inliers = sql(
        f"{LABELLED_POINTS} SELECT cluster_no FROM labelled WHERE center_set = 'rough_6' AND {WITHIN_TRIM_LIMITS}"
    )
    assert (
        dict(zip(classified.cluster_no, classified.n_points))
        == inliers.cluster_no.value_counts().to_dict()
    )


def test_large_dataset_has_six_clusters_one_per_shape(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    assert sorted(
        fetch(clusters.cluster_shape_naming(spark, data_dir))["shape"]
    ) == sorted(SHAPES)
    assert clusters.kmeans_elbow(spark, data_dir).filter("is_elbow").first().k == 6


def test_approx_percentiles_have_rank_error_within_one_percent(spark, tables, sql):
    distances = {
        key: np.sort(rows.distance)
        for key, rows in sql(CENTERED_POINTS).groupby("object_id")
    }
    actual = objects.object_distance_quantiles_approx(spark, tables).collect()
    assert sorted(row[:2] for row in actual) == sorted(product(distances, (5, 50, 95)))
    for object_id, pct, n, distance in actual:
        assert n == len(distances[object_id])
        min_rank = max(1, n * (pct - 1) // 100)
        max_rank = min(n, -(-n * (pct + 1) // 100))
        assert (
            distances[object_id][min_rank - 1] - 1e-6
            <= distance
            <= distances[object_id][max_rank - 1] + 1e-6
        )


def test_sample_contains_unmodified_points_from_every_object(spark, tables, sql):
    n_points_expr = "count(*) OVER (PARTITION BY object_id) AS n_points"
    points = sql(
        f"{OBJECT_POINTS} SELECT object_id, {n_points_expr}, point_id, x1, x2, x3 FROM points"
    )
    sample = fetch(objects.object_scatter_sample(spark, tables))
    assert_same_rows(
        sample[points.columns], points[points.point_id.isin(sample.point_id)], atol=0
    )
    sample_numbers = sample.groupby("object_id").sample_no.agg(sorted).to_dict()
    assert sample_numbers == {
        key: list(range(1, min(n, 200) + 1))
        for key, n in points.groupby("object_id").size().items()
    }


def test_sample_is_uniform_deterministic_and_limited_before_shuffle(spark):
    points = spark.range(20_000).selectExpr("id AS point_id", "id % 2 AS label")
    sample = scatter_sample(points, "label")
    assert "200, Partial" in physical_plan(sample)
    assert fetch(sample).groupby("label").point_id.mean().between(9000, 11_000).all()
    assert_same_rows(
        scatter_sample(points.repartition(3), "label", size=1500).filter(
            "sample_no <= 200"
        ),
        sample,
    )
