"""Fit a geometric figure to each object in raw point files, recovering its edges, axes or branches."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.vectors import orientation_angles, vector_norm
from starsieve.jobs.loading import load_point_files
from starsieve.operators.clustering.assignment import (
    UPPER_LIMITS,
    assign_clusters,
    drop_outliers,
)
from starsieve.operators.shapes.figure_distances import with_figure_distances
from starsieve.operators.shapes.figures import fit_figures
from starsieve.sources.models import load_centers
from starsieve.sources.outputs import write_table
from starsieve.workspace import temporary_tables

_CLUSTER_KEY = "cluster_no"


def reconstruct_objects(
    spark: SparkSession,
    path: str,
    centers_path: str,
    output: str,
    center_set: str | None = None,
    limits: Mapping[str, float] = UPPER_LIMITS,
    strict: bool = False,
) -> DataFrame:
    """Fit a line, star, sphere, box or ellipsoid to the points assigned to each saved centre.

    Points above the per-axis ``limits`` are dropped first. Returns ``figures``, partitioned by cluster, with
    one row per figure vector: the shape and centre, the ``vector`` with its ``length`` and its ``angles``
    to the axes, and ``misfit``, the root mean square distance from the points to the figure.

    Also writes ``points`` (parsed records and quarantined lines) and ``distances`` (each inlier with its
    cluster and its distance to that cluster's figure) under ``output``.
    """
    centers = load_centers(spark, centers_path, center_set)
    points = load_point_files(
        spark, path, f"{output}/points", centers.coordinates.shape[1], strict
    ).records
    with temporary_tables(spark) as persist:
        inliers = persist(
            assign_clusters(drop_outliers(points, limits), centers).drop(
                "squared_distance"
            )
        )
        figures = fit_figures(inliers, _CLUSTER_KEY)
        distances = write_table(
            with_figure_distances(inliers, figures, _CLUSTER_KEY), f"{output}/distances"
        )
    rms_errors = distances.groupBy(_CLUSTER_KEY).agg(
        F.expr("sqrt(avg(distance * distance)) AS misfit")
    )
    vectors = figures.join(rms_errors, _CLUSTER_KEY).selectExpr(
        "*", "posexplode(vectors) AS (place, vector)"
    )
    report = vectors.select(
        _CLUSTER_KEY,
        F.expr("place + 1 AS vector_no"),
        "n_points",
        "shape",
        "center",
        "vector",
        vector_norm(F.col("vector")).alias("length"),
        orientation_angles(F.col("vector")).alias("angles"),
        "misfit",
    )
    return write_table(report, f"{output}/figures", [_CLUSTER_KEY])
