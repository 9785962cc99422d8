"""Tests for the PCA-based queries against a direct decomposition of each group's points."""

import numpy as np
import pandas as pd
import pytest

from starsieve.plans import clusters, embeddings, objects
from starsieve.plans.clusters_sql import WITHIN_TRIM_LIMITS, LABELLED_POINTS
from starsieve.plans.common_sql import is_finite_vector
from starsieve.plans.objects_sql import OBJECT_POINTS
from tests.brute_force import Shape, cluster_means, nearest
from tests.support import assert_same_rows, fetch, to_matrix


def build_component_rows(*columns: np.ndarray) -> list[tuple]:
    return [(i, *row) for i, row in enumerate(np.column_stack(columns), 1)]


def explained_variance_ratio(shape: Shape) -> float:
    return (
        np.nan
        if np.isnan(shape.n_dimensions)
        else shape.shares[: shape.n_dimensions].sum()
    )


def left_factor(shape: Shape) -> np.ndarray:
    singular_values = np.where(
        shape.eigenvalues > 1e-6 * shape.eigenvalues[0], shape.singular_values, np.nan
    )
    return shape.centered @ shape.components.T / singular_values


def rebuilt(shape: Shape) -> np.ndarray:
    projected = shape.centered @ shape.basis[:3].T @ shape.basis[:3]
    rows = np.column_stack(
        [shape.centroid + projected, np.linalg.norm(shape.centered - projected, axis=1)]
    )
    return (
        rows
        if shape.eigenvalues[2] - shape.eigenvalues[3] > 1e-6 * shape.eigenvalues[0]
        else rows * np.nan
    )


def density(shape: Shape) -> list[tuple]:
    if np.isnan(shape.extents[:2]).any():
        return []
    counts, *_ = np.histogram2d(*shape.scores[:, :2].T, bins=30)
    return [(*bin_index, counts[bin_index]) for bin_index in zip(*np.nonzero(counts))]


ROWS_PER_OBJECT = {
    objects.object_pca: lambda s: build_component_rows(s.eigenvalues, s.components),
    objects.object_explained_variance: lambda s: build_component_rows(
        s.singular_values, s.shares, s.shares.cumsum()
    ),
    objects.object_intrinsic_dimension: lambda s: [
        (s.n, s.n_dimensions, explained_variance_ratio(s))
    ],
    objects.object_ellipsoid_volume: lambda s: [
        (s.n, s.volume, s.volume / max(s.n - 1, 1) ** 1.5)
    ],
    objects.object_principal_extents: lambda s: [(s.n, *s.extents[:3])],
    objects.object_line_direction: lambda s: [(*s.components[0], s.extents[0])],
    objects.object_scatter_density: density,
}

VALUES_PER_POINT = {
    objects.object_projected_points: lambda shape: shape.scores,
    objects.object_svd: left_factor,
    objects.object_reconstructed_points: rebuilt,
}


@pytest.fixture(scope="module")
def object_shapes(sql) -> list[tuple[int, pd.Series, Shape]]:
    groups = sql(f"{OBJECT_POINTS} FROM points").groupby("object_id")
    return [
        (object_id, rows.point_id, Shape(to_matrix(rows))) for object_id, rows in groups
    ]


@pytest.fixture(scope="module")
def cluster_shapes(sql) -> dict[int, Shape]:
    groups = sql(
        f"{LABELLED_POINTS} FROM labelled WHERE center_set = 'rough_6' AND {WITHIN_TRIM_LIMITS}"
    ).groupby("cluster_no")
    return {cluster_no: Shape(to_matrix(rows)) for cluster_no, rows in groups}


@pytest.fixture(scope="module")
def vectors(sql) -> pd.DataFrame:
    is_valid = is_finite_vector("embedding", 64)
    return sql(
        f"SELECT vec_id, label, embedding::DOUBLE[] AS x FROM embeddings WHERE {is_valid} ORDER BY vec_id"
    )


def assert_rows(result, rows: list[tuple], atol: float) -> None:
    assert_same_rows(result, pd.DataFrame(rows, columns=result.columns), atol)


@pytest.mark.parametrize("query", ROWS_PER_OBJECT, ids=lambda query: query.__name__)
def test_per_object_metrics_match_reference(spark, tables, object_shapes, query):
    rows = [
        (object_id, *row)
        for object_id, _, shape in object_shapes
        for row in ROWS_PER_OBJECT[query](shape)
    ]
    assert_rows(query(spark, tables), rows, atol=1e-7)


@pytest.mark.parametrize("query", VALUES_PER_POINT, ids=lambda query: query.__name__)
def test_per_point_values_match_reference(spark, tables, object_shapes, query):
    result = fetch(query(spark, tables)).set_index(["object_id", "point_id"])
    assert len(result) == sum(shape.n for *_, shape in object_shapes)
    for object_id, point_ids, shape in object_shapes:
        # Scale the tolerance: an uncentered projection multiplies any direction error by the distance from the origin.
        scale = (
            np.linalg.norm(shape.centroid)
            if query is objects.object_projected_points
            else 1
        )
        actual = result.loc[object_id].loc[point_ids]
        np.testing.assert_allclose(
            actual, VALUES_PER_POINT[query](shape), rtol=0, atol=1e-7 * scale
        )


def test_orientation_angles(spark, tables, object_shapes):
    rows = [
        (key, i + 1, j + 1, angle)
        for key, _, s in object_shapes
        for (i, j), angle in np.ndenumerate(s.angles[:3])
    ]
    assert_rows(objects.object_orientation_angles(spark, tables), rows, atol=1e-5)


def test_cluster_shape_report(spark, tables, cluster_shapes):
    rows = [
        (
            key,
            s.n,
            *s.centroid,
            s.distances.mean(),
            s.distances.std(),
            s.n_dimensions,
            s.volume,
            *s.extents[:3],
        )
        + (np.minimum(s.angles[0], 180 - s.angles[0]).min(),)
        for key, s in cluster_shapes.items()
    ]
    assert_rows(clusters.cluster_shape_report(spark, tables), rows, atol=1e-8)


def test_cluster_summary_export(spark, tables, cluster_shapes):
    rows = [
        (key, i, s.n, *rest)
        for key, s in cluster_shapes.items()
        for i, *rest in build_component_rows(s.centroid, s.shares)
    ]
    assert_rows(clusters.cluster_summary_export(spark, tables), rows, atol=1e-10)


def test_embedding_label_spectrum(spark, tables, vectors):
    shapes = {
        label: Shape(np.stack(rows.x)) for label, rows in vectors.groupby("label")
    }
    rows = [
        (key, i, s.n, *rest)
        for key, s in shapes.items()
        for i, *rest in build_component_rows(s.eigenvalues, s.shares)
    ]
    assert_rows(embeddings.embedding_label_spectrum(spark, tables), rows, atol=1e-13)


def test_embedding_leading_components(spark, tables, vectors):
    shape = Shape(np.stack(vectors.x))
    total_variance = shape.points.var(axis=0, ddof=1).sum()
    rows = [
        (i + 1, j + 1, loading, shape.eigenvalues[i], total_variance)
        for (i, j), loading in np.ndenumerate(shape.basis[:3])
    ]
    assert_rows(
        embeddings.embedding_leading_components_approx(spark, tables), rows, atol=1e-9
    )


def test_embedding_clusters_converge_and_report_size_and_dimensions(
    spark, tables, vectors
):
    result = fetch(embeddings.embedding_cluster_dimensions(spark, tables)).sort_values(
        "vec_id", ignore_index=True
    )
    points = np.stack(vectors.x)
    labels = result.cluster_no.to_numpy()
    assert result.vec_id.equals(vectors.vec_id)
    assert set(labels) == set(range(6))
    assert (
        nearest(points, cluster_means(points, labels, np.zeros((6, 64))))[0] == labels
    ).mean() >= 0.99
    for _, members in result.groupby("cluster_no"):
        assert set(members.cluster_size) == {len(members)}
        np.testing.assert_array_equal(
            members.n_dimensions, Shape(points[members.index]).n_dimensions
        )
