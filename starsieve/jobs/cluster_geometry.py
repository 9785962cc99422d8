"""Cluster raw point files and compute each cluster's centre, dimension, size and orientation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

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
from starsieve.operators.shapes.geometry import cluster_shape_report, component_angles
from starsieve.operators.shapes.naming import classify_shapes
from starsieve.operators.shapes.pca import principal_components, project_points
from starsieve.operators.shapes.profile import (
    axis_variances,
    distance_histogram,
    sphere_radius,
)
from starsieve.sources.models import save_centers
from starsieve.sources.outputs import write_cluster_summary, write_table

_CLUSTER_KEY = "cluster_no"


def measure_clusters(
    spark: SparkSession,
    path: str,
    output: str,
    k: int = 6,
    dim: int = 6,
    elbow_ks: Sequence[int] = ELBOW_KS,
    limits: Mapping[str, float] = UPPER_LIMITS,
    seed: int = SEED,
    strict: bool = False,
) -> DataFrame:
    """Cluster points with k-means, drop outliers, and compute each cluster's geometry.

    Outliers are points above the per-axis ``limits``. Centres are fitted before outlier removal and are
    not refitted. Returns the ``report`` table, with one row per cluster and axis or component ``i``.
    Also writes these tables under ``output``:

    * ``points``: parsed records and quarantined lines; ``labelled``: all points with their cluster assignment
    * ``centers``: the model; ``cost_curve``: the cost for each of ``elbow_ks``, with the elbow marked
    * ``summary``: explained variance ratios and centroid, one directory per cluster
    * ``shapes``: dimension, extents, radius, volumes and tilt; ``shape_names``: shape classes and supporting metrics
    * ``components``, ``angles``, ``axis_variances`` and ``distance_histogram``
    * ``projections``: uncentred inliers projected onto their cluster's principal components
    """
    points = load_point_files(spark, path, f"{output}/points", dim, strict).records
    fits_by_k = fit_kmeans_range(points, sorted({k, *elbow_ks}), seed)
    centers = fits_by_k[k].centers
    save_centers(spark, centers, f"{output}/centers")
    write_table(mark_elbow(kmeans_cost_curve(spark, fits_by_k)), f"{output}/cost_curve")

    labelled = write_table(
        assign_clusters(points, centers).drop("squared_distance"), f"{output}/labelled"
    )
    inliers = drop_outliers(labelled, limits)
    shapes = write_table(
        cluster_shape_report(inliers, _CLUSTER_KEY, dim).join(
            sphere_radius(inliers, _CLUSTER_KEY), _CLUSTER_KEY
        ),
        f"{output}/shapes",
    )
    write_cluster_summary(shapes, f"{output}/summary")
    write_table(
        classify_shapes(inliers, _CLUSTER_KEY, stored_pcs=shapes),
        f"{output}/shape_names",
    )
    write_table(principal_components(shapes, _CLUSTER_KEY), f"{output}/components")
    write_table(component_angles(shapes, _CLUSTER_KEY), f"{output}/angles")
    write_table(axis_variances(inliers, _CLUSTER_KEY), f"{output}/axis_variances")
    write_table(
        distance_histogram(inliers, _CLUSTER_KEY), f"{output}/distance_histogram"
    )
    write_table(project_points(inliers, shapes, _CLUSTER_KEY), f"{output}/projections")

    report = (
        centers.to_table(spark)
        .join(shapes, _CLUSTER_KEY, "left")
        .selectExpr("*", "posexplode(center) AS (place, model_center)")
        .selectExpr(
            _CLUSTER_KEY,
            "place + 1 AS i",
            "model_center",
            "coalesce(n_points, 0) AS n_points",
            "centroid[place] AS centroid",
            "variance_shares[place] AS variance_share",
            "extents[place] AS extent",
            "distance_mean",
            "distance_std",
        )
    )
    return write_table(report, f"{output}/report")
