"""Size and orientation of each group, derived from its principal components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import ellipsoid_volume, orientation_angles
from starsieve.operators.shapes.pca import cluster_pca, intrinsic_dimension, with_scores
from starsieve.workspace import materialize


def principal_extents(
    points: DataFrame, pca_df: DataFrame, by: str, n: int = 3
) -> DataFrame:
    """Add extents and distance statistics to ``pca_df``, using one additional pass over the points.

    ``extents`` holds the range along each of the first ``n`` components, such as a box's edge lengths or
    a line's length, and is null for undetermined components. ``distance_mean`` and ``distance_std`` are
    the mean and population standard deviation of the distances to the centroid.
    """
    pca_df = materialize(pca_df)
    extent_exprs = (
        f"IF(bool_or(determined{i}), max(score{i}) - min(score{i}), NULL)"
        for i in range(n)
    )
    group_stats = (
        with_scores(points, pca_df, by, range(n), stored=True)
        .groupBy(by)
        .agg(
            F.expr(f"array({', '.join(extent_exprs)}) AS extents"),
            F.expr("avg(distance) AS distance_mean"),
            F.expr("stddev_pop(distance) AS distance_std"),
        )
    )
    return pca_df.join(group_stats, by)


def component_angles(pca_df: DataFrame, by: str, n: int = 3) -> DataFrame:
    """Return the ``angle`` in degrees between each leading ``component`` and each ``axis``, or null if undetermined."""
    return (
        pca_df.selectExpr(
            "*", f"explode(sequence(0, least({n}, size(centroid)) - 1)) AS i"
        )
        .withColumn(
            "angles",
            orientation_angles(F.expr("IF(determined[i], components[i], NULL)")),
        )
        .selectExpr(
            by,
            "i",
            "posexplode(coalesce(angles, array_repeat(double(NULL), size(centroid)))) AS (j, angle)",
        )
        .selectExpr(by, "i + 1 AS component", "j + 1 AS axis", "angle")
    )


def with_volumes(pca_df: DataFrame) -> DataFrame:
    """Add the volumes of two ellipsoids spanned by the three leading components.

    ``volume_sv`` uses singular values as semi-axes, so it grows with the number of points.
    ``volume_1sigma`` uses standard deviations, so it is comparable across groups.
    """
    return pca_df.withColumns(
        {
            "volume_sv": ellipsoid_volume(
                F.expr("transform(eigenvalues, value -> sqrt((n_points - 1) * value))")
            ),
            "volume_1sigma": ellipsoid_volume(F.transform("eigenvalues", F.sqrt)),
        }
    )


def cluster_shape_report(points: DataFrame, by: str, n_extents: int = 3) -> DataFrame:
    """Compute all shape metrics for each group in two passes over the points.

    The result contains the principal components, extents, distance statistics, intrinsic dimension, volumes and
    ``tilt``, the smallest angle in degrees between the first component and any coordinate axis.
    """
    extents_df = principal_extents(points, cluster_pca(points, by), by, n_extents)
    tilt = F.array_min(
        orientation_angles(F.expr("IF(determined[0], components[0], NULL)"))
    )
    return with_volumes(intrinsic_dimension(extents_df)).withColumn("tilt", tilt)
