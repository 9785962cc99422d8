"""Estimate the number of objects in raw point files, then classify and measure each object."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.vectors import unpack_sql
from starsieve.jobs.loading import load_point_files
from starsieve.operators.clustering.assignment import (
    UPPER_LIMITS,
    assign_clusters,
    drop_outliers,
)
from starsieve.operators.clustering.kmeans import (
    ELBOW_KS,
    SEED,
    fit_kmeans_range,
    kmeans_cost_curve,
    mark_elbow,
)
from starsieve.operators.shapes.geometry import principal_extents, with_volumes
from starsieve.operators.shapes.naming import classify_shapes
from starsieve.operators.shapes.pca import cluster_pca
from starsieve.sources.outputs import write_table

_CLUSTER_KEY = "cluster_no"

_SHAPE_SIZES_SQL = """CASE WHEN shape IN ('cube', 'slanted_box') THEN extents
                 WHEN shape = 'line' THEN array(extents[0])
                 WHEN shape IN ('sphere', 'star') THEN array(distance_mean)
                 WHEN shape = 'ellipsoid' THEN array(volume_sv) END"""


def discover_objects(
    spark: SparkSession,
    path: str,
    output: str,
    limits: Mapping[str, float] = UPPER_LIMITS,
    seed: int = SEED,
    dim: int = 6,
    strict: bool = False,
) -> DataFrame:
    """Select the number of clusters with the elbow method, then classify and measure each cluster's shape.

    Points above the per-axis ``limits`` are dropped after fitting. The reported size is the three extents
    for a box, the length for a line, the mean radius for a sphere or star, and the volume for an ellipsoid.

    Returns ``objects``, partitioned by cluster, with the fitted centre, shape, supporting metrics, centroid,
    sizes and orientation. Also writes ``points`` and ``cost_curve`` (with the elbow marked) under ``output``.
    """
    points = load_point_files(spark, path, f"{output}/points", dim, strict).records
    fits_by_k = fit_kmeans_range(points, ELBOW_KS, seed)
    cost_curve = write_table(
        mark_elbow(kmeans_cost_curve(spark, fits_by_k)), f"{output}/cost_curve"
    )
    elbow = cost_curve.filter("is_elbow").select("k").first()
    centers = fits_by_k[elbow.k if elbow else min(fits_by_k)].centers

    inliers = assign_clusters(drop_outliers(points, limits), centers)
    # A perfect cube has tied eigenvalues, so its components are not unique. Accept any of them for measuring it.
    pcs = cluster_pca(inliers, _CLUSTER_KEY).withColumn(
        "determined", F.expr("transform(eigenvalues, value -> true)")
    )
    measurements = with_volumes(principal_extents(inliers, pcs, _CLUSTER_KEY)).drop(
        "n_points"
    )
    shape_labels = classify_shapes(inliers, _CLUSTER_KEY)
    objects = (
        centers.to_table(spark)
        .join(shape_labels.join(measurements, _CLUSTER_KEY), _CLUSTER_KEY, "left")
        .fillna({"n_points": 0, "shape": "unknown"})
        .replace("slanted box", "slanted_box", "shape")
        .selectExpr(
            _CLUSTER_KEY,
            *unpack_sql("center", "c", dim),
            *shape_labels.drop(_CLUSTER_KEY).columns,
            *(f"get({_SHAPE_SIZES_SQL}, {i}) AS size{i + 1}" for i in range(3)),
            "centroid",
            "slice(components, 1, 3) AS orientation",
        )
    )
    return write_table(objects, f"{output}/objects", [_CLUSTER_KEY])
