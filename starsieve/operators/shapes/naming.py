"""Classify each group's shape using features invariant to translation, scale and rotation."""

from collections import Counter
from itertools import combinations_with_replacement, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import euclidean_distance, numbered, vector_columns
from starsieve.operators.shapes.pca import (
    cluster_pca,
    moments_from_components,
    with_scores,
)
from starsieve.operators.shapes.profile import cluster_moments
from starsieve.operators.skew import GroupSummary
from starsieve.workspace import materialize

# Default minimum number of points required to classify a group.
MIN_POINTS = 10

# Outlier cutoff as a multiple of the RMS distance to the centroid. All supported shapes fit within it.
_OUTLIER_DISTANCE = 2.5

# After whitening, the corner of a box lies at a squared distance of 9.
_MAX_WHITENED_DISTANCE = 12

# Minimum explained variance ratio of the first component for a line, and of the first three for a solid.
_LINE_VARIANCE_RATIO = 0.9
_SOLID_VARIANCE_RATIO = 0.94

# Coefficient of variation of the distances to the centroid: about 0 for a shell, 0.26 to 0.29 for a solid
# ball or cube, and 0.58 for the branches of a star.
_HOLLOW_SPREAD_THRESHOLD = 0.12
_BRANCHED_SPREAD_THRESHOLD = 0.33

# Expected corner score of any box. Any ellipsoid scores 0.
_BOX_CORNER_SCORE = 1.728

# Standard error of the corner score for n points: about 18 / n for a round shape, with an additional
# 7.4 / sqrt(n) for a box. Measurement noise adds a constant term that does not shrink with n.
_ROUND_SCORE_ERROR = "hypot(18 / n_points, 0.1)"
_BOX_SCORE_ERROR = f"hypot(7.4 / sqrt(n_points), {_ROUND_SCORE_ERROR})"


def classify_shapes(
    points: DataFrame,
    by: str,
    fewest_points: int = MIN_POINTS,
    stored_pcs: DataFrame | None = None,
) -> DataFrame:
    """Classify each group's ``shape`` as line, star, sphere, cube, ellipsoid, slanted box, or unknown.

    A group is unknown if it has fewer than ``fewest_points`` points, has zero variance, or is exactly planar.
    Outliers are filtered out first. The classification features are returned with the label:

    * ``line_share`` and ``solid_share``: the variance ratio explained by the first one and three components.
    * ``evenness``: the ratio of the third component's standard deviation to the first's.
    * ``radial_spread``: the coefficient of variation of centroid distances, which separates shells from stars.
    * ``corner_score``: the deviation from spherical symmetry after whitening the top three components.

    Pass already materialized principal components as ``stored_pcs`` to save a pass over the points.
    """
    coord_cols = vector_columns(points)
    if stored_pcs is None:
        moments = GroupSummary(cluster_moments(points, by), "n_points")
    else:
        moments = GroupSummary(
            moments_from_components(stored_pcs, by, len(coord_cols)),
            "n_points",
            stored=True,
        )
    max_distance = F.expr(f"{_OUTLIER_DISTANCE} * sqrt(scatter / n_points)")
    is_inlier = (
        euclidean_distance(coord_cols, numbered("c", len(coord_cols))) <= max_distance
    )
    inliers = moments.attach(points, [by]).filter(is_inlier).select(by, *coord_cols)

    pcs = materialize(cluster_pca(inliers, by))
    pca_features = pcs.selectExpr(
        by,
        "cumulative_shares[0] AS line_share",
        "cumulative_shares[2] AS solid_share",
        "sqrt(eigenvalues[2] / eigenvalues[0]) AS evenness",
    )
    features = pca_features.join(
        _compute_shape_features(
            with_scores(inliers, pcs, by, range(3), stored=True), by
        ),
        by,
    )
    return (
        moments.table.select(by, "n_points")
        .join(features, by, "left")
        .selectExpr(by, f"{_shape_sql(fewest_points)} AS shape", f"* EXCEPT ({by})")
    )


def _shape_sql(fewest_points: int) -> str:
    # Sampling error makes an isotropic shape look anisotropic, so relax the threshold for small groups.
    is_isotropic = "evenness >= 0.8 - 1.6 / sqrt(n_points)"
    is_round = f"corner_score / {_ROUND_SCORE_ERROR} < ({_BOX_CORNER_SCORE} - corner_score) / {_BOX_SCORE_ERROR}"
    return f"""CASE
        WHEN n_points < {fewest_points} OR line_share IS NULL THEN 'unknown'
        WHEN line_share >= {_LINE_VARIANCE_RATIO} THEN 'line'
        WHEN solid_share < {_SOLID_VARIANCE_RATIO} THEN IF(radial_spread >= {_BRANCHED_SPREAD_THRESHOLD}, 'star', 'sphere')
        WHEN corner_score IS NULL THEN 'unknown'
        WHEN {is_isotropic} THEN IF(radial_spread < {_HOLLOW_SPREAD_THRESHOLD} OR {is_round}, 'sphere', 'cube')
        ELSE IF({is_round}, 'ellipsoid', 'slanted box')
    END"""


def _compute_shape_features(scored_points: DataFrame, by: str) -> DataFrame:
    """Compute each group's ``radial_spread`` and ``corner_score``.

    The corner score is the squared norm of the traceless part of the whitened fourth moments, that
    is, the power in spherical harmonics of degree 4. Each point's product with itself is subtracted
    to correct the small-sample bias that would otherwise be mistaken for corners.
    """

    def moment_name(*indices: int) -> str:
        return "m" + "".join(map(str, sorted(indices)))

    inlier_filter = f"FILTER (WHERE r2 <= {_MAX_WHITENED_DISTANCE})"
    multiplicities = Counter(
        moment_name(*indices) for indices in product(range(3), repeat=4)
    )
    squared_norm = " + ".join(
        f"{count} * {name} * {name}" for name, count in multiplicities.items()
    )
    squared_trace_norm = " + ".join(
        f"pow({' + '.join(moment_name(i, j, k, k) for k in range(3))}, 2)"
        for i, j in product(range(3), repeat=2)
    )
    harmonic_power = (
        f"({squared_norm} - 6D / 7 * ({squared_trace_norm}) + 3D / 35 * r4 * r4)"
    )
    return (
        scored_points.selectExpr(
            by,
            "distance",
            *(f"try_divide(score{i}, sqrt(eigenvalue{i})) AS z{i}" for i in range(3)),
        )
        .selectExpr("*", "z0 * z0 + z1 * z1 + z2 * z2 AS r2")
        .groupBy(by)
        .agg(
            F.expr("try_divide(stddev_pop(distance), avg(distance)) AS radial_spread"),
            F.expr(f"count(*) {inlier_filter} AS n"),
            F.expr(f"avg(r2 * r2) {inlier_filter} AS r4"),
            F.expr(f"avg(r2 * r2 * r2 * r2) {inlier_filter} AS r8"),
            *(
                F.expr(
                    f"avg({' * '.join(f'z{i}' for i in indices)}) {inlier_filter} AS {moment_name(*indices)}"
                )
                for indices in combinations_with_replacement(range(3), 4)
            ),
        )
        .selectExpr(
            by,
            "radial_spread",
            f"try_divide(n * {harmonic_power} - 8D / 35 * r8, n - 1) AS corner_score",
        )
    )
