"""Tests for the range finder's leading components against a full singular value decomposition."""

import numpy as np
import pyarrow as pa
from pytest import approx

from starsieve.functions.vectors import to_wide_vector
from starsieve.operators.arrays import matrix_to_lists
from starsieve.operators.shapes.range_finder import leading_components
from starsieve.plans.common_sql import is_finite_vector
from starsieve.plans.embeddings import embedding_label_components_approx
from tests.support import fetch, make_points_df


def assert_captures_top_variance(
    points: np.ndarray, components: np.ndarray, singular_values
) -> None:
    centered = points - points.mean(axis=0)
    exact_singular_values = np.linalg.svd(centered, compute_uv=False)[: len(components)]
    assert components @ components.T == approx(np.eye(len(components)), abs=1e-9)
    assert (components.max(axis=1) >= -components.min(axis=1)).all()
    assert np.linalg.norm(centered @ components.T, axis=0) == approx(
        singular_values, abs=1e-6 * exact_singular_values[0]
    )
    assert (
        np.square(singular_values).sum()
        >= 0.99 * np.square(exact_singular_values).sum()
    )


def test_components_capture_near_optimal_variance_per_label(spark, tables, sql):
    result = fetch(embedding_label_components_approx(spark, tables)).sort_values(
        ["component", "axis"]
    )
    vectors = sql(
        f"FROM embeddings WHERE label IS NOT NULL AND {is_finite_vector('embedding', 64)}"
    )
    points_by_label = {
        label: np.stack(rows.embedding).astype(float)
        for label, rows in vectors.groupby("label")
    }
    assert set(result.label) == {
        label
        for label, points in points_by_label.items()
        if np.ptp(points, axis=0).any()
    }
    for label, rows in result.groupby("label"):
        components = rows.loading.to_numpy().reshape(3, 64)
        singular_values = rows.singular_value.to_numpy()[::64]
        assert_captures_top_variance(
            points_by_label[label], components, singular_values
        )


def test_handles_4096_dimensions_with_slowly_decaying_spectrum(spark):
    points = (
        np.random.default_rng(0).normal(size=(500, 4096)) * np.arange(1, 4097) ** -0.2
        + 1000
    )
    df = spark.createDataFrame(
        pa.table({"label": [7] * len(points), "vector": matrix_to_lists(points)})
    )
    (result,) = leading_components(
        df.repartition(3).select("label", to_wide_vector("vector", 4096)), "label", k=5
    ).collect()
    assert_captures_top_variance(
        points, np.array(result.components), result.singular_values
    )
    assert (result.n_points, result.total_variance) == (
        500,
        approx(points.var(axis=0, ddof=1).sum()),
    )


def test_handles_rank_deficient_small_and_low_dimensional_groups(spark, tight_limits):
    groups = {
        "line": np.outer(np.arange(50), [1, 2, -3]),
        "two": np.eye(3)[:2] * [1, 2, 3],
    }
    groups |= {"same": [[0.1] * 3] * 7, "one": [[1] * 3]}
    rows_by_label = {
        row.label: row
        for row in leading_components(
            make_points_df(spark, groups), "label", k=4
        ).collect()
    }
    assert set(rows_by_label) == {"line", "two"}
    for label, row in rows_by_label.items():
        assert_captures_top_variance(
            np.array(groups[label]), np.array(row.components), row.singular_values
        )
