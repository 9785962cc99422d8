"""Tests for box, star and sphere fitting and object reconstruction, on synthetic shapes and the input tables."""

from itertools import combinations, permutations, product
from math import ceil, cos, radians

import numpy as np
import pytest
from pytest import approx

from starsieve.cli import main
from starsieve.functions.vectors import dot_sql, numbered
from starsieve.operators.shapes.directions import select_separated_directions
from starsieve.operators.shapes.figure_distances import distance_to_figure
from starsieve.operators.shapes.pca import cluster_pca
from starsieve.operators.shapes.profile import center_points
from starsieve.operators.shapes.solids import fit_box_edges
from starsieve.operators.shapes.spheres import sphere_report
from starsieve.operators.shapes.stars import refit_hubs, find_star_branches
from starsieve.plans import clusters, objects
from starsieve.plans.clusters_sql import WITHIN_TRIM_LIMITS, LABELLED_POINTS
from starsieve.plans.objects_sql import OBJECT_POINTS
from starsieve.workspace import materialize
from tests.support import fetch, to_matrix, make_points_df
from tests.test_shapes import random_rotation

AXES = np.eye(6)
FIGURES = [
    ("line", 12 * AXES[:1]),
    ("box", 7 * AXES[:3]),
    ("box", np.array([[10, 0, 0], [4, 6, 0], [1, 2, 3]]) @ AXES[:3]),
    ("box", np.diag([12, 2, 1.5]) @ AXES[:3]),
    ("ellipsoid", np.diag([11, 7, 4]) @ AXES[:3]),
    ("sphere", 9 * AXES[:1]),
    ("star", 11 * np.vstack([AXES, -AXES])),
    ("star", np.array([[12, 0, 0], [6, 8, 0], [0, 2, 8]]) @ AXES[:3]),
]


def normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_figure_points(
    shape: str, vectors: np.ndarray, n: int, rng: np.random.Generator, blur: float = 0.0
) -> np.ndarray:
    """Sample ``n`` points uniformly from a figure at the origin, adding Gaussian noise with stddev ``blur``."""
    if shape == "sphere":
        points = normalize(rng.normal(size=(n, 6))) * np.linalg.norm(vectors)
    elif shape == "star":
        points = vectors[rng.integers(len(vectors), size=n)] * rng.random((n, 1))
    elif shape == "ellipsoid":
        points = (
            normalize(rng.normal(size=(n, 3))) * rng.random((n, 1)) ** (1 / 3) @ vectors
        )
    else:
        points = rng.uniform(-1, 1, (n, len(vectors))) @ vectors
    return points + rng.normal(0, blur, (n, 6))


def match_nearest_vectors(
    actual: np.ndarray, expected: np.ndarray, either_way: bool
) -> np.ndarray:
    """Return the nearest actual vector for each expected vector, allowing sign flips if ``either_way`` is set."""
    assert len(actual) == len(expected)
    actual = np.vstack([actual, -actual]) if either_way else actual
    return actual[np.linalg.norm(expected[:, None] - actual, axis=2).argmin(axis=1)]


@pytest.fixture(scope="module")
def trimmed(sql) -> dict[int, np.ndarray]:
    points = sql(
        f"{LABELLED_POINTS} FROM labelled WHERE center_set = 'rough_6' AND {WITHIN_TRIM_LIMITS}"
    )
    return {
        cluster_no: to_matrix(rows) - to_matrix(rows).mean(axis=0)
        for cluster_no, rows in points.groupby("cluster_no")
    }


def test_recovers_edges_of_rotated_cube_and_sheared_box(spark, either_route):
    rng = np.random.default_rng(0)
    half_edges = {
        "cube": FIGURES[1][1] @ random_rotation(rng),
        "slanted": FIGURES[2][1] @ random_rotation(rng),
    }
    groups = {
        name: sample_figure_points("box", vectors, 20_000, rng, blur=0.05) + 1e5
        for name, vectors in half_edges.items()
    }
    points_df = make_points_df(
        spark,
        groups
        | {
            "flat": sample_figure_points("box", AXES[:2], 50, rng),
            "dot": [[1] * 6] * 5,
        },
    )
    actual = {
        row.label: row
        for row in fit_box_edges(
            points_df, materialize(cluster_pca(points_df, "label")), "label"
        ).collect()
    }
    assert actual.keys() == half_edges.keys()
    for name, vectors in half_edges.items():
        edges = match_nearest_vectors(
            np.array(actual[name].edges), 2 * vectors, either_way=True
        )
        assert np.linalg.norm(edges, axis=1) == approx(
            2 * np.linalg.norm(vectors, axis=1), rel=0.02
        )
        assert (normalize(edges) * normalize(vectors)).sum(axis=1).min() > cos(
            radians(2)
        )
        assert actual[name].kurtosis == approx(1.8, abs=0.02)


def test_box_edges_minimize_kurtosis_over_rotations(spark, tables, trimmed):
    result = fetch(clusters.cluster_box_edges(spark, tables)).sort_values("edge_no")
    assert set(result.cluster_no) == set(trimmed)
    rng = np.random.default_rng(0)
    rotations = np.linalg.qr(
        np.eye(3)
        + rng.normal(size=(6000, 3, 3)) * rng.choice([0.01, 100], (6000, 1, 1))
    ).Q
    for cluster_no, rows in result.groupby("cluster_no"):
        directions = np.cos(np.radians(to_matrix(rows, "angle")))
        points = trimmed[cluster_no]
        principal_axes = np.linalg.svd(points, full_matrices=False).Vh[:3]
        assert np.linalg.norm(directions @ principal_axes.T, axis=1) == approx([1] * 3)
        assert (
            directions.max(axis=1) > -directions.min(axis=1)
        ).all() and rows.edge_length.is_monotonic_decreasing
        coordinates = points @ np.linalg.pinv(
            directions * rows.edge_length.to_numpy()[:, None]
        )
        assert np.cov(coordinates.T, bias=True) == approx(np.eye(3) / 12, abs=1e-9)
        assert rows["kurtosis"].tolist() == approx([144 * np.mean(coordinates**4)] * 3)
        assert rows["kurtosis"].max() <= min(
            144 * np.square(np.square(coordinates @ rotation)).mean()
            for rotation in rotations
        )


def assert_valid_star(branches, centered_points: np.ndarray) -> None:
    distances = np.linalg.norm(centered_points, axis=1)
    directions = to_matrix(branches, "d")
    outer_points = centered_points[distances > distances.mean()]
    assert (
        set(branches.n_outer) == {len(outer_points)}
        and set(branches.n_branches) == {len(branches)}
        and len(branches) >= 3
    )
    assert (
        branches.branch_no.tolist() == list(range(1, len(branches) + 1))
        and branches.branch_length.is_monotonic_decreasing
    )
    assert all(a @ b < cos(radians(45)) for a, b in combinations(directions, 2))
    assert 10 * branches.n_held.sum() >= 9 * len(outer_points)
    for direction, branch in zip(directions, branches.itertuples()):
        inliers = outer_points[normalize(outer_points) @ direction >= cos(radians(15))]
        assert len(inliers) == branch.n_held >= len(outer_points) / 100 and normalize(
            inliers.mean(axis=0)
        ) @ direction >= cos(radians(1))
        assert branch.branch_length == approx(
            np.sort(inliers @ direction)[ceil(99 * len(inliers) / 100) - 1]
        )


def test_recovers_star_branches_and_ignores_other_shapes(spark, either_route):
    rng = np.random.default_rng(1)
    planar_tips = np.array([[10, 0], [-4, 8], [-6, -8]]) @ AXES[:2]
    tips = {
        "twelve": FIGURES[6][1] @ random_rotation(rng),
        "three": planar_tips @ random_rotation(rng),
    }
    tips["faint"] = np.vstack([planar_tips, 9 * AXES[3]])
    groups = {
        name: sample_figure_points(
            "star", tips[name][: 3 if name == "faint" else None], 9000, rng, 0.1
        )
        for name in tips
    }
    groups["faint"] = np.vstack(
        [
            groups["faint"],
            sample_figure_points("star", tips["faint"][3:], 200, rng, 0.1),
        ]
    )
    groups |= {
        shape: sample_figure_points(shape, vectors, 5000, rng, 0.1)
        for shape, vectors in FIGURES[:2] + FIGURES[4:6]
    }
    result = fetch(
        find_star_branches(
            center_points(make_points_df(spark, groups | {"dot": [[1] * 6]}), "label"),
            "label",
        )
    )
    assert set(result.label) == set(tips)
    for name, rows in result.sort_values("branch_no").groupby("label"):
        assert_valid_star(rows, groups[name] - groups[name].mean(axis=0))
        fitted_tips = match_nearest_vectors(
            to_matrix(rows, "d") * rows.branch_length.to_numpy()[:, None],
            tips[name],
            either_way=False,
        )
        assert (
            np.linalg.norm(fitted_tips - tips[name], axis=1)
            < 0.05 * np.linalg.norm(tips[name], axis=1)
        ).all()


def test_refit_hubs_moves_hub_to_branch_intersection(spark):
    rng = np.random.default_rng(5)
    coordinate_cols = numbered("x", 6)
    tips = {
        "even": FIGURES[6][1] @ random_rotation(rng),
        "lopsided": np.diag([12, 9, 10]) @ random_rotation(rng)[:3],
    }
    hubs = {name: 0.5 * normalize(rng.normal(size=6)) for name in tips}
    points_df = make_points_df(
        spark,
        {
            name: sample_figure_points("star", tips[name], 12_000, rng, 0.1)
            + hubs[name]
            for name in tips
        },
    )
    with_distance_df = points_df.selectExpr(
        "*", f"sqrt({dot_sql(coordinate_cols, coordinate_cols)}) AS distance"
    )
    stars = refit_hubs(
        with_distance_df, find_star_branches(with_distance_df, "label"), "label"
    ).collect()
    assert {star.label for star in stars} == set(tips)
    for star in stars:
        lengths = np.linalg.norm(star.vectors, axis=1).tolist()
        assert np.linalg.norm(
            star.shift - hubs[star.label]
        ) < 0.03 and lengths == sorted(lengths, reverse=True)
        fitted_tips = match_nearest_vectors(
            np.array(star.vectors), tips[star.label], either_way=False
        )
        assert (normalize(fitted_tips) * normalize(tips[star.label])).sum(
            axis=1
        ).min() > cos(radians(0.5))
        assert np.linalg.norm(fitted_tips, axis=1) == approx(
            np.linalg.norm(tips[star.label], axis=1), rel=0.02
        )


def test_cluster_star_branches_returns_valid_stars(spark, tables, trimmed):
    result = fetch(clusters.cluster_star_branches(spark, tables))
    assert len(result)
    for cluster_no, rows in result.sort_values("branch_no").groupby("cluster_no"):
        assert_valid_star(rows, trimmed[cluster_no])


@pytest.mark.parametrize("seed", range(10))
def test_selects_maximal_separated_subset_when_one_exists(seed):
    rng = np.random.default_rng(seed)
    directions = normalize(rng.normal(size=(10, 3)))
    weights = rng.integers(1, 9, 10)
    valid_subsets = [
        list(subset)
        for size in range(3, 11)
        for subset in combinations(range(10), size)
        if all(directions[a] @ directions[b] < 0.5 for a, b in permutations(subset, 2))
    ]
    max_weight = max(weights[subset].sum() for subset in valid_subsets)
    for min_weight in (max_weight, max_weight - 5):
        selected = sorted(
            select_separated_directions(directions, weights, 0.5, min_weight, 3)
        )
        assert (
            selected in valid_subsets
            and weights[selected].sum() >= min_weight
            and not any(set(selected) < set(other) for other in valid_subsets)
        )
    assert (
        select_separated_directions(directions, weights, 0.5, max_weight + 1, 3) == []
    )


def test_recovers_center_and_radius_of_translated_partial_sphere(spark):
    rng = np.random.default_rng(2)
    exact, noisy = (
        sample_figure_points("sphere", 9 * AXES[:1], 4000, rng, blur)
        for blur in (0, 0.05)
    )
    groups = {
        "cap": exact[exact[:, 0] > 5] + 1e5,
        "half": noisy[noisy[:, 0] > 0] + 40,
        "six": exact[:6],
    }
    actual = {
        row.label: row[2:]
        for row in sphere_report(make_points_df(spark, groups), "label").collect()
    }
    assert actual["cap"] == approx((*[1e5] * 6, 9, 0), abs=1e-7)
    assert actual["half"] == approx((*[40] * 6, 9, 0.05), abs=0.02)
    assert actual["six"] == (None,) * 8


def test_sphere_fit_matches_linear_least_squares(spark, tables, sql):
    actual = {
        row.object_id: row[1:]
        for row in objects.object_sphere_fit(spark, tables).collect()
    }
    for object_id, rows in sql(f"{OBJECT_POINTS} FROM points").groupby("object_id"):
        mean = to_matrix(rows).mean(axis=0)
        expected = [None] * 8
        points = to_matrix(rows) - mean
        eigenvalues = np.linalg.eigvalsh(points.T @ points)
        if (
            len(np.unique(points, axis=0)) >= 7
            and eigenvalues[0] > 1e-6 * eigenvalues[-1]
        ):
            *center, intercept = np.linalg.lstsq(
                np.insert(2 * points, 6, 1, axis=1), np.square(points).sum(axis=1)
            )[0]
            radius = np.sqrt(intercept + np.dot(center, center))
            residuals = np.linalg.norm(points - center, axis=1) - radius
            expected = [*mean + center, radius, np.sqrt(np.mean(residuals**2))]
        assert actual.pop(object_id) == approx(
            (len(rows), *expected), abs=1e-7 * (expected[6] or 0)
        )
    assert not actual


@pytest.mark.parametrize(("shape", "vectors"), [FIGURES[i] for i in (0, 2, 4, 7)])
def test_distance_to_figure_matches_dense_mesh_approximation(shape, vectors):
    rng = np.random.default_rng(3)
    steps = np.linspace(-1, 1, 41)
    mesh = sample_figure_points(shape, vectors, 60_000, rng)
    if shape == "box":
        mesh = np.array(list(product(steps, repeat=3))) @ vectors
    offsets = rng.normal(0, 6, (60, 6))
    mesh_distances = np.array(
        [np.linalg.norm(mesh - offset, axis=1).min() for offset in offsets]
    )
    distances = distance_to_figure(shape, vectors, offsets)
    assert (distances <= mesh_distances + 1e-9).all() and distances == approx(
        mesh_distances, abs=0.2
    )
    assert distance_to_figure(shape, vectors, mesh[::100]).max() < 1e-9


@pytest.mark.parametrize("blur", [0.0, 0.2])
def test_cli_reconstructs_synthetic_objects_from_csv(spark, tmp_path, blur):
    rng = np.random.default_rng(4)
    true_figures = [
        (shape, vectors @ random_rotation(rng)) for shape, vectors in FIGURES
    ]
    point_sets = [
        np.vstack(
            [
                sample_figure_points(*figure, 1000, rng, blur),
                45 * normalize(rng.normal(size=(2, 6))),
            ]
        )
        for figure in true_figures
    ]
    point_sets += [rng.normal(0, 3, (1000, 6)), rng.normal(0, 3, (3, 6))]
    centers = np.outer(np.arange(len(point_sets) + 1), 200 * AXES[5])
    point_cloud = np.vstack(
        [
            *(points + center for points, center in zip(point_sets, centers)),
            61 * AXES[0],
        ]
    )
    np.savetxt(
        tmp_path / "cloud.csv", point_cloud, delimiter=",", header="a made-up bad line"
    )
    centers_df = spark.createDataFrame(
        list(enumerate(centers.tolist())), "cluster_no long, center array<double>"
    )
    centers_df.coalesce(1).write.parquet(str(tmp_path / "centers"))
    paths = (str(tmp_path / name) for name in ("cloud.csv", "centers", "out"))
    main(["object-reconstruction", *paths, "--limits", "60"], spark)

    figures, distances = (
        fetch(spark.read.parquet(str(tmp_path / "out" / name)))
        for name in ("figures", "distances")
    )
    assert len(distances) == len(point_cloud) - 1
    assert len(list((tmp_path / "out/figures").glob("cluster_no=*"))) == len(point_sets)
    true_figures += [("unknown", np.zeros((1, 6)))] * 2
    for (cluster_no, rows), (shape, vectors) in zip(
        figures.sort_values("vector_no").groupby("cluster_no"), true_figures
    ):
        fitted_vectors, center, points = (
            np.stack(rows.vector),
            rows.center.iloc[0] - centers[cluster_no],
            point_sets[cluster_no],
        )
        assert (set(rows["shape"]), set(rows.n_points)) == (
            {shape},
            {len(points)},
        ), cluster_no
        assert rows.misfit.to_numpy() == approx(
            np.sqrt(
                np.mean(distance_to_figure(shape, fitted_vectors, points - center) ** 2)
            )
        )
        assert rows.length.is_monotonic_decreasing
        if shape != "unknown":
            max_length = np.linalg.norm(vectors, axis=1).max()
            errors = (
                rows.length - max_length
                if shape == "sphere"
                else match_nearest_vectors(fitted_vectors, vectors, shape != "star")
                - vectors
            )
            assert (
                max(map(np.linalg.norm, [center, *errors])) <= 0.1 * max_length
            ), cluster_no
