"""Fit a geometric figure to each group: a line, star, spherical shell, box or ellipsoid.

Every candidate shape is fitted, and the noise level is estimated from each fit's residuals. The figure with the
lowest penalized noise is selected. The penalties favour a thin figure over a solid that merely encloses it.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import (
    euclidean_distance,
    numbered,
    unpack_sql,
    vector_columns,
)
from starsieve.operators.shapes.figure_distances import with_figure_distances
from starsieve.operators.shapes.pca import cluster_pca
from starsieve.operators.shapes.profile import cluster_moments
from starsieve.operators.shapes.solids import fit_box_edges, fit_ellipsoid_axes
from starsieve.operators.shapes.spheres import fit_spheres
from starsieve.operators.shapes.stars import (
    StarRule,
    refit_hubs,
    find_star_branches,
    estimate_star_hubs,
)
from starsieve.operators.skew import GroupSummary
from starsieve.workspace import store, temporary_tables

# Default minimum number of points required to fit a figure.
MIN_POINTS = 20

# Outlier cutoff in RMS radii. No point on a solid or line is more than three RMS radii from its centre.
_OUTLIER_DISTANCE = 3.1

# Allow short, noisy and closely spaced branches, because the overall star fit is scored afterwards.
_STAR_RULE = StarRule(
    outer_from=0.7, fewest_held=4, apart_degrees=30, held_percent=70, greedy=True
)

# Mean kurtosis over all directions is 2.28 for a box and 2.14 for an ellipsoid, versus 1.8 for a spherical shell and
# 3 for a Gaussian. Kurtosis is 0.48 lower along a box's edges, whereas an ellipsoid's is the same in every direction.
_IS_UNIFORMLY_FILLED = "mean_kurtosis BETWEEN 1.92 AND 2.75"
_HAS_CORNERS = "mean_kurtosis - kurtosis > 0.24"

# Noise is estimated from this quantile of the distances, making it robust to a few outliers.
_NOISE_QUANTILE = 0.95

# Noise floor and maximum accepted noise, as fractions of the group's RMS radius.
_NO_BLUR, _MOST_BLUR = 0.005, 0.12

# Multiplier applied to each shape's noise estimate when comparing fits.
_SHAPE_PENALTIES = {
    "line": 1.0,
    "sphere": 1.3,
    "star": 1.3,
    "box": 1.8,
    "ellipsoid": 1.8,
}


def fit_figures(points: DataFrame, by: str, min_points: int = MIN_POINTS) -> DataFrame:
    """Return each group's best-fitting figure: ``n_points``, ``shape``, ``center`` and ``vectors`` (longest first).

    See :mod:`~starsieve.operators.shapes.figure_distances` for the meaning of the vectors. A group with too few
    points or no acceptable fit is ``unknown`` and centred on its mean. Fits are robust to outliers.
    ``points`` must not contain duplicate rows, and is read many times.
    """
    coord_cols = vector_columns(points)
    centroid_cols = numbered("c", len(coord_cols))
    with temporary_tables(points.sparkSession) as store_temp:
        group_stats = store_temp(
            cluster_moments(points, by).selectExpr(
                "*", "sqrt(scatter / n_points) AS size"
            )
        )
        is_inlier = euclidean_distance(
            coord_cols, centroid_cols
        ) <= _OUTLIER_DISTANCE * F.col("size")
        eligible_groups = GroupSummary(
            group_stats.filter(f"n_points >= {min_points}"), "n_points", stored=True
        )
        inliers = (
            eligible_groups.attach(points, [by])
            .filter(is_inlier)
            .select(*points.columns)
        )
        pca_df = store_temp(cluster_pca(inliers, by).filter("eigenvalues IS NOT NULL"))

        shape_fits = [
            _fit_line_figures(pca_df, by),
            _fit_star_figures(points, inliers, pca_df, by),
            _fit_sphere_figures(inliers, pca_df, by),
            _fit_solid_figures(inliers, pca_df, by),
        ]
        fits = store_temp(
            reduce(DataFrame.unionByName, shape_fits).join(
                group_stats.select(by, "n_points"), by
            )
        )
        best_shapes = _select_best_fits(
            with_figure_distances(points.select(by, *coord_cols), fits, by),
            pca_df,
            by,
            len(coord_cols),
        )
        return store(
            group_stats.join(
                fits.drop("n_points").join(best_shapes, [by, "shape"]), by, "left"
            ).selectExpr(
                by,
                "n_points",
                "coalesce(shape, 'unknown') AS shape",
                f"coalesce(center, array({', '.join(centroid_cols)})) AS center",
                f"coalesce(vectors, array(array_repeat(0D, {len(coord_cols)}))) AS vectors",
            )
        )


def _fit_line_figures(pca_df: DataFrame, by: str) -> DataFrame:
    """Fit a line segment along the first principal component.

    A uniform distribution's variance is a third of its squared half-length. The second eigenvalue estimates the noise.
    """
    half_vector = (
        "transform(components[0], x -> x * sqrt(3 * (eigenvalues[0] - eigenvalues[1])))"
    )
    return pca_df.selectExpr(
        by, "'line' AS shape", "centroid AS center", f"array({half_vector}) AS vectors"
    )


def _fit_star_figures(
    points: DataFrame, inliers: DataFrame, pca_df: DataFrame, by: str
) -> DataFrame:
    coord_cols = vector_columns(points)
    hub_cols = numbered("hub", len(coord_cols))
    hubs = estimate_star_hubs(inliers, by).join(pca_df.select(by, "n_points"), by)
    hubs = GroupSummary(
        hubs.selectExpr(by, "n_points", *unpack_sql("hub", "hub", len(coord_cols))),
        "n_points",
    )
    centered = (
        hubs.attach(points, [by])
        .withColumn("distance", euclidean_distance(coord_cols, hub_cols))
        .withColumns(
            {
                coord_col: F.col(coord_col) - F.col(hub_col)
                for coord_col, hub_col in zip(coord_cols, hub_cols)
            }
        )
        .select(*points.columns, "distance")
    )
    center = f"zip_with(array({', '.join(hub_cols)}), shift, (proposed, step) -> proposed + step)"
    return (
        refit_hubs(
            centered, find_star_branches(centered, by, _STAR_RULE), by, _STAR_RULE
        )
        .join(hubs.table, by)
        .selectExpr(by, "'star' AS shape", f"{center} AS center", "vectors")
    )


def _fit_sphere_figures(inliers: DataFrame, pca_df: DataFrame, by: str) -> DataFrame:
    radius_vector = "transform(center, (x, i) -> IF(i = 0, radius, 0))"
    return fit_spheres(inliers, pca_df, by).selectExpr(
        by, "'sphere' AS shape", "center", f"array({radius_vector}) AS vectors"
    )


def _fit_solid_figures(inliers: DataFrame, pca_df: DataFrame, by: str) -> DataFrame:
    half_edges = "transform(edges, edge -> transform(edge, x -> x / 2))"
    return (
        fit_box_edges(inliers, pca_df, by)
        .filter(_IS_UNIFORMLY_FILLED)
        .join(fit_ellipsoid_axes(inliers, pca_df, by).select(by, "semi_axes"), by)
        .selectExpr(
            by,
            f"IF({_HAS_CORNERS}, 'box', 'ellipsoid') AS shape",
            "centroid AS center",
            f"IF({_HAS_CORNERS}, {half_edges}, semi_axes) AS vectors",
        )
    )


def _select_best_fits(
    distances: DataFrame, pca_df: DataFrame, by: str, width: int
) -> DataFrame:
    """Return the best-fitting ``shape`` for each group that has an acceptable fit.

    With unit noise on each of the k axes orthogonal to a figure, 95% of the distances are within sqrt(k) + 1.
    """
    codimension = (
        f"IF(shape = 'sphere', 1, {width} - IF(shape IN ('line', 'star'), 1, 3))"
    )
    penalty = f"map({', '.join(f'{shape!r}, {factor}' for shape, factor in _SHAPE_PENALTIES.items())})[shape]"
    return (
        distances.groupBy(by, "shape")
        .agg(F.percentile_approx("distance", _NOISE_QUANTILE, 1000).alias("far"))
        .join(
            pca_df.selectExpr(by, "sqrt(eigenvalues[0] / variance_shares[0]) AS size"),
            by,
        )
        .selectExpr("*", f"far / (sqrt({codimension}) + 1) / size AS blur")
        .filter(f"blur <= {_MOST_BLUR}")
        .groupBy(by)
        .agg(
            F.expr(
                f"min(struct(greatest(blur, {_NO_BLUR}) * {penalty}, shape)).shape AS shape"
            )
        )
    )
