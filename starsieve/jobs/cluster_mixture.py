"""Split a point cloud into objects and outliers with a mixture model, without manual thresholds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators.clustering.mixture import (
    BACKGROUND_CLUSTER,
    INITIAL_VARIANCE,
    fit_mixture,
    label_by_mixture,
)
from starsieve.sources.models import load_centers, load_mixture, save_mixture
from starsieve.sources.outputs import write_table
from starsieve.sources.tables import SCHEMAS, clean_points
from starsieve.workspace import temporary_tables


def separate_objects(
    spark: SparkSession,
    path: str,
    centers_path: str,
    output: str,
    center_set: str | None = None,
    start_variance: float = INITIAL_VARIANCE,
) -> DataFrame:
    """Fit a mixture model, initialized from saved centres, to a Parquet table of points and separate the outliers.

    Returns every point with its label and the iteration count in ``rounds``. Writes the ``objects`` and
    ``outliers`` tables under ``output``, along with the ``mixture`` model for use with :func:`apply_mixture`.
    """
    with temporary_tables(spark) as persist:
        points = persist(_read_points(spark, path))
        mixture, n_iterations = fit_mixture(
            points, load_centers(spark, centers_path, center_set), start_variance
        )
        save_mixture(spark, mixture, f"{output}/mixture")
        return _write_objects_and_outliers(
            persist(label_by_mixture(points, mixture)), output
        ).withColumn("rounds", F.lit(n_iterations))


def apply_mixture(
    spark: SparkSession, mixture_path: str, path: str, output: str
) -> DataFrame:
    """Label a Parquet table of points with a saved mixture model and write ``objects`` and ``outliers``."""
    with temporary_tables(spark) as persist:
        return _write_objects_and_outliers(
            persist(
                label_by_mixture(
                    _read_points(spark, path), load_mixture(spark, mixture_path)
                )
            ),
            output,
        )


def _read_points(spark: SparkSession, path: str) -> DataFrame:
    return clean_points(
        spark.read.schema(SCHEMAS["space_points"]).parquet(path).drop("received_at")
    )


def _write_objects_and_outliers(labelled: DataFrame, output: str) -> DataFrame:
    is_outlier = F.col("cluster_no") == BACKGROUND_CLUSTER
    objects = write_table(labelled.filter(~is_outlier), f"{output}/objects")
    return objects.union(write_table(labelled.filter(is_outlier), f"{output}/outliers"))
