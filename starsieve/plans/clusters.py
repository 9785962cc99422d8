"""Queries that cluster the unlabelled point cloud, or evaluate and measure its stored clusterings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.vectors import (
    numbered,
    orientation_angles,
    unpack_sql,
    vector_norm,
)
from starsieve.jobs.cluster_geometry import measure_clusters
from starsieve.jobs.cluster_mixture import separate_objects
from starsieve.jobs.object_discovery import discover_objects
from starsieve.jobs.object_reconstruction import reconstruct_objects
from starsieve.operators.clustering import kmeans
from starsieve.operators.clustering.assignment import (
    assign_clusters,
    get_cluster_members,
    drop_outliers,
    measure_trim_effect,
)
from starsieve.operators.clustering.quality import clustering_cost, silhouette
from starsieve.operators.shapes import geometry
from starsieve.operators.shapes.naming import classify_shapes
from starsieve.operators.shapes.pca import cluster_pca
from starsieve.operators.shapes.profile import center_points
from starsieve.operators.shapes.solids import fit_box_edges
from starsieve.operators.shapes.stars import find_star_branches
from starsieve.operators.shapes.views import scatter_view
from starsieve.plans.staging import as_text_files
from starsieve.sources.models import read_center_set, read_center_sets, save_centers
from starsieve.sources.outputs import (
    read_cluster_summary,
    write_cluster_summary,
    write_table,
)
from starsieve.sources.tables import POINT_DIM, read_table, table_path, clean_points
from starsieve.workspace import materialize, scratch_folder, store


def cluster_geometry_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the raw point files into six objects and compute the center, spread and extents of each."""
    output = output or scratch_folder(spark, "cluster-geometry")
    path = as_text_files(spark, sf_dir, "point_lines")
    return measure_clusters(spark, path, output)


def object_discovery_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Infer the number of objects in the raw point files and return each one's shape and shape-specific sizes."""
    output = output or scratch_folder(spark, "objects")
    objects = discover_objects(
        spark, as_text_files(spark, sf_dir, "point_lines"), output
    )
    return objects.select(
        "cluster_no",
        *numbered("c", POINT_DIM),
        "n_points",
        "shape",
        *numbered("size", 3),
    )


def object_reconstruction_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Reconstruct the geometry of each object in the raw point files, with one row per edge, axis or branch."""
    output = output or scratch_folder(spark, "figures")
    path = as_text_files(spark, sf_dir, "point_lines")
    return reconstruct_objects(
        spark, path, table_path(sf_dir, "center_sets"), output, "rough_6"
    ).selectExpr(
        "cluster_no",
        "vector_no",
        "n_points",
        "shape",
        *unpack_sql("center", "c", POINT_DIM),
        *unpack_sql("vector", "v", POINT_DIM),
        "misfit",
    )


def cluster_mixture_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a mixture model and return each point's cluster (-1 for outliers) and membership probability."""
    output = output or scratch_folder(spark, "mixture")
    points_path = table_path(sf_dir, "space_points")
    centers_path = table_path(sf_dir, "center_sets")
    labelled = separate_objects(spark, points_path, centers_path, output, "rough_6")
    return labelled.select(
        "point_id", "cluster_no", "membership", "log_density", "rounds"
    )


def cluster_box_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a cube or parallelepiped to each trimmed cluster and return the lengths and angles of its three edges."""
    points = _materialize_clusters(spark, sf_dir)
    return (
        fit_box_edges(
            points, materialize(cluster_pca(points, "cluster_no")), "cluster_no"
        )
        .selectExpr("*", "posexplode(edges) AS (place, edge)")
        .withColumns(
            {
                "edge_length": vector_norm(F.col("edge")),
                "angles": orientation_angles(F.col("edge")),
            }
        )
        .selectExpr(
            "cluster_no",
            "place + 1 AS edge_no",
            "n_points",
            "kurtosis",
            "edge_length",
            *unpack_sql("angles", "angle", POINT_DIM),
        )
    )


def cluster_star_branches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the direction, point count and length of each branch of the star-shaped trimmed clusters."""
    return find_star_branches(
        center_points(store(_trimmed_clusters(spark, sf_dir)), "cluster_no"),
        "cluster_no",
    )


def points_trim_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop outliers, keeping the points whose first three coordinates are all at most 90."""
    return drop_outliers(_read_points(spark, sf_dir))


def cluster_assign_points(
    spark: SparkSession, sf_dir: str, center_set: str = "fine_200"
) -> DataFrame:
    """Return each point with its nearest stored center and first three coordinates, for the overview plot."""
    labelled = assign_clusters(
        _read_points(spark, sf_dir), read_center_set(spark, sf_dir, center_set)
    )
    with_distance = labelled.withColumn("distance", F.sqrt("squared_distance")).drop(
        "squared_distance"
    )
    return scatter_view(with_distance, numbered("x", 3))


def cluster_members_extract(
    spark: SparkSession, sf_dir: str, cluster_no: int = 0, output: str | None = None
) -> DataFrame:
    """Write the trimmed points partitioned by cluster, and read back the points of one cluster."""
    output = output or scratch_folder(spark, "clusters")
    partitioned_df = write_table(
        _trimmed_clusters(spark, sf_dir), output, ["cluster_no"]
    )
    return get_cluster_members(partitioned_df, cluster_no)


def cluster_cost_by_center_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each stored clustering's sum of squared distances from the points to their nearest center."""
    return clustering_cost(_read_points(spark, sf_dir), read_center_sets(spark, sf_dir))


def cluster_silhouette(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the silhouette score, from -1 to 1, of each stored clustering."""
    return silhouette(
        store(_read_points(spark, sf_dir).drop("point_id")),
        read_center_sets(spark, sf_dir),
    )


def cluster_trim_effect(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many points outlier trimming removes from each cluster, and how far its centroid shifts."""
    return measure_trim_effect(
        _read_points(spark, sf_dir), read_center_set(spark, sf_dir, "rough_6")
    )


def cluster_shape_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each trimmed cluster's size, centroid, spread, dimensionality, volume, extents and tilt."""
    return geometry.cluster_shape_report(
        _materialize_clusters(spark, sf_dir), "cluster_no"
    ).selectExpr(
        "cluster_no",
        "n_points",
        *unpack_sql("centroid", "c", POINT_DIM),
        "distance_mean",
        "distance_std",
        "n_dimensions",
        "volume_sv",
        *unpack_sql("extents", "extent", 3),
        "tilt",
    )


def cluster_shape_naming(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each trimmed cluster's shape, with supporting metrics, instead of inspecting its plots manually."""
    return classify_shapes(_materialize_clusters(spark, sf_dir), "cluster_no")


def cluster_summary_export(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Export each trimmed cluster's centroid and explained variance ratios, then read them back."""
    output = output or scratch_folder(spark, "cluster-summary")
    write_cluster_summary(
        cluster_pca(_trimmed_clusters(spark, sf_dir), "cluster_no"), output
    )
    return (
        read_cluster_summary(spark, output)
        .selectExpr("*", "posexplode(centroid) AS (place, mean)")
        .selectExpr(
            "cluster_no",
            "place + 1 AS i",
            "n_points",
            "mean AS centroid",
            "variance_shares[place] AS variance_share",
        )
    )


def kmeans_fit(
    spark: SparkSession, sf_dir: str, k: int = 6, output: str | None = None
) -> DataFrame:
    """Fit and save ``k`` centers, and return each with its point count and cost."""
    output = output or scratch_folder(spark, "centers")
    fit = kmeans.fit_kmeans(_read_points(spark, sf_dir), k)
    save_centers(spark, fit.centers, output)
    return _center_report(spark, fit)


def kmeans_cost_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the centers and total cost for k = 1 to 14, the elbow curve used to choose k."""
    return (
        _cost_curve(spark, sf_dir)
        .selectExpr("*", "inline(centers)")
        .selectExpr(
            "k",
            "cluster_no",
            *unpack_sql("center", "c", POINT_DIM),
            "n_total",
            "total_cost",
        )
    )


def kmeans_elbow(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cost reduction from each additional cluster, and flag the k at the elbow of the cost curve."""
    return kmeans.mark_elbow(_cost_curve(spark, sf_dir).select("k", "total_cost"))


def kmeans_refine_centers(
    spark: SparkSession, sf_dir: str, center_set: str = "random_6"
) -> DataFrame:
    """Run k-means from stored centers until convergence, and report the number of iterations."""
    fit = kmeans.refine_centers(
        _read_points(spark, sf_dir), read_center_set(spark, sf_dir, center_set)
    )
    return _center_report(spark, fit).withColumn("rounds", F.lit(fit.rounds))


def _read_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_points(read_table(spark, sf_dir, "space_points").drop("received_at"))


def _trimmed_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    centers = read_center_set(spark, sf_dir, "rough_6")
    return assign_clusters(points_trim_outliers(spark, sf_dir), centers).drop(
        "squared_distance"
    )


def _materialize_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    return store(_trimmed_clusters(spark, sf_dir).drop("point_id"))


def _cost_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kmeans.kmeans_cost_curve(
        spark, kmeans.fit_kmeans_range(_read_points(spark, sf_dir), kmeans.ELBOW_KS)
    )


def _center_report(spark: SparkSession, fit: kmeans.KMeansFit) -> DataFrame:
    return kmeans.fitted_centers(spark, {len(fit.sizes): fit}).selectExpr(
        "cluster_no", *unpack_sql("center", "c", POINT_DIM), "n_points", "cost"
    )
