"""Queries that compute statistics and geometry from each scanned object's point cloud."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.vectors import numbered, unpack_sql
from starsieve.jobs.object_summaries import merge_object_points, open_summary_store
from starsieve.operators.shapes import geometry, pca, profile, views
from starsieve.operators.shapes.naming import MIN_POINTS, classify_shapes
from starsieve.operators.shapes.spheres import sphere_report
from starsieve.sources.outputs import write_table
from starsieve.sources.tables import POINT_DIM, read_table, clean_object_points
from starsieve.workspace import materialize, scratch_folder, store

_GROUP_KEY = "object_id"


def object_centroids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each object's point count and centroid."""
    return profile.cluster_centroids(_read_points(spark, sf_dir), _GROUP_KEY)


def object_axis_variances(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each object's variance along the six original axes, as a symmetry check."""
    return profile.axis_variances(_read_points(spark, sf_dir), _GROUP_KEY)


def object_centered_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point centered on its object's centroid, with its distance from the centroid."""
    return profile.center_points(_materialize_points(spark, sf_dir), _GROUP_KEY)


def object_radial_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each object's distances to its centroid, giving a sphere's radius or a star's branch length."""
    return profile.radial_stats(_materialize_points(spark, sf_dir), _GROUP_KEY)


def object_sphere_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a sphere to each object, recovering the true center and radius of a partially scanned shell."""
    return sphere_report(_materialize_points(spark, sf_dir), _GROUP_KEY)


def object_distance_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 30-bin histogram of centroid distances per object, to distinguish hollow shells from solids."""
    return profile.distance_histogram(_materialize_points(spark, sf_dir), _GROUP_KEY)


def object_distance_quantiles_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate each object's 5th, 50th and 95th distance percentiles, which are robust to outliers."""
    return profile.distance_quantiles(
        _materialize_points(spark, sf_dir), _GROUP_KEY, percents=(5, 50, 95)
    )


def object_stray_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return outliers whose centroid distance is more than three standard deviations above their object's mean."""
    return profile.find_outliers(_materialize_points(spark, sf_dir), _GROUP_KEY)


def object_pca(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all six principal components of each object, with their eigenvalues."""
    return pca.principal_components(_components(spark, sf_dir), _GROUP_KEY).selectExpr(
        _GROUP_KEY, "component", "eigenvalue", *unpack_sql("loadings", "v", POINT_DIM)
    )


def object_explained_variance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each object's singular values and the explained variance ratio of each component."""
    return pca.explained_variance(_components(spark, sf_dir), _GROUP_KEY)


def object_intrinsic_dimension(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of components needed to explain 95% of each object's variance."""
    dimensions = pca.intrinsic_dimension(_components(spark, sf_dir))
    return dimensions.select(_GROUP_KEY, "n_points", "n_dimensions", "explained_share")


def object_orientation_angles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the angles between each object's top three principal components and the six original axes."""
    return geometry.component_angles(_components(spark, sf_dir), _GROUP_KEY)


def object_ellipsoid_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each object's ellipsoid volume over its top three principal components."""
    return geometry.with_volumes(_components(spark, sf_dir)).select(
        _GROUP_KEY, "n_points", "volume_sv", "volume_1sigma"
    )


def object_principal_extents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each object's extents along its top three principal components."""
    return geometry.principal_extents(
        *_points_and_components(spark, sf_dir), _GROUP_KEY
    ).selectExpr(_GROUP_KEY, "n_points", *unpack_sql("extents", "extent", 3))


def object_line_direction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a line to each object and return its unit direction vector and length."""
    direction = unpack_sql("IF(determined[0], components[0], NULL)", "d", POINT_DIM)
    lines = geometry.principal_extents(
        *_points_and_components(spark, sf_dir), _GROUP_KEY, n=1
    )
    return lines.selectExpr(_GROUP_KEY, *direction, "extents[0] AS line_length")


def object_projected_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project each point onto its object's principal components without centering, for 2-D and 3-D plots."""
    return pca.project_points(*_points_and_components(spark, sf_dir), _GROUP_KEY)


def object_reconstructed_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each point reconstructed from its object's 3-D projection, with the reconstruction error."""
    return pca.reconstruct_points(*_points_and_components(spark, sf_dir), _GROUP_KEY)


def object_svd(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each point's left singular factor, and write the singular values and right factors to ``output``."""
    output = output or scratch_folder(spark, "right-factors")
    svd = pca.cluster_svd(*_points_and_components(spark, sf_dir), _GROUP_KEY)
    write_table(svd.right, output)
    return svd.left


def object_scatter_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a 30x30 histogram of each object's 2-D projection, for plotting objects of any size."""
    projected = pca.project_points(
        *_points_and_components(spark, sf_dir), _GROUP_KEY, center=True
    )
    return views.scatter_density(projected, _GROUP_KEY, numbered("pc", 2))


def object_scatter_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 200 points per object, for scatter plots."""
    plot_columns = numbered("x", 3)
    sample = views.scatter_sample(
        materialize(views.scatter_view(_read_points(spark, sf_dir), plot_columns)),
        _GROUP_KEY,
    )
    return sample.select(_GROUP_KEY, "sample_no", "n_points", "point_id", *plot_columns)


def object_shape_naming(
    spark: SparkSession, sf_dir: str, min_points: int = MIN_POINTS
) -> DataFrame:
    """Classify each object as a cube, sphere, line, star, ellipsoid or slanted box, with supporting metrics."""
    return classify_shapes(_materialize_points(spark, sf_dir), _GROUP_KEY, min_points)


def object_summary_merge(
    spark: SparkSession,
    sf_dir: str,
    cutoff_date: str = "2025-03-25",
    output: str | None = None,
) -> DataFrame:
    """Store summaries of points measured before the cutoff, merge in the rest, and report each merge action."""
    output = output or scratch_folder(spark, "object-summaries")
    points = read_table(spark, sf_dir, "object_points")
    is_before_cutoff = (
        F.col("measured_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    ).eqNullSafe(True)
    summary_store = open_summary_store(spark, output)
    merge_object_points(
        summary_store, clean_object_points(points.filter(is_before_cutoff))
    )
    previous_version = summary_store.version
    merge_object_points(
        summary_store, clean_object_points(points.filter(~is_before_cutoff))
    )
    return profile.with_total_variance(summary_store.read("summaries")).selectExpr(
        "* EXCEPT (merge_action, version)",
        f"IF(version > {previous_version}, merge_action, 'unchanged') AS merge_action",
    )


def _read_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    points = clean_object_points(read_table(spark, sf_dir, "object_points"))
    return points.select("point_id", _GROUP_KEY, *numbered("x", POINT_DIM))


def _materialize_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    return store(_read_points(spark, sf_dir))


def _components(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pca.cluster_pca(_read_points(spark, sf_dir), _GROUP_KEY)


def _points_and_components(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    points = _materialize_points(spark, sf_dir)
    return points, pca.cluster_pca(points, _GROUP_KEY)
