"""PCA and k-means clustering queries over 64-dimensional embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators.clustering.assignment import assign_clusters
from starsieve.operators.clustering.kmeans import fit_kmeans
from starsieve.operators.shapes.pca import (
    cluster_pca,
    intrinsic_dimension,
    principal_components,
)
from starsieve.operators.shapes.range_finder import leading_components
from starsieve.operators.skew import join_summary
from starsieve.sources.tables import read_table, clean_embeddings
from starsieve.workspace import materialize


def embedding_label_spectrum(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the PCA eigenvalues for each label, which indicate its effective dimensionality."""
    pcs = cluster_pca(
        _read_embeddings(spark, sf_dir).filter("label IS NOT NULL"), "label"
    )
    return principal_components(pcs, "label").selectExpr(
        "label", "component", "n_points AS n_vectors", "eigenvalue", "variance_share"
    )


def embedding_cluster_dimensions(
    spark: SparkSession, sf_dir: str, k: int = 6
) -> DataFrame:
    """Return each vector's k-means cluster, with the cluster's size and intrinsic dimension."""
    vectors = _read_embeddings(spark, sf_dir).drop("label")
    assignments = materialize(assign_clusters(vectors, fit_kmeans(vectors, k).centers))
    clusters = intrinsic_dimension(cluster_pca(assignments, "cluster_no")).selectExpr(
        "cluster_no", "n_points AS cluster_size", "n_dimensions"
    )
    return join_summary(
        assignments.select("vec_id", "cluster_no"),
        clusters,
        ["cluster_no"],
        "cluster_size",
    ).select("vec_id", *clusters.columns)


def embedding_leading_components_approx(
    spark: SparkSession, sf_dir: str, n: int = 3
) -> DataFrame:
    """Return the top ``n`` principal components of all vectors, by default three for a 3-D view.

    The result is exact: at this dimensionality the full covariance takes one pass, the same as a sketch.
    """
    pcs = cluster_pca(
        _read_embeddings(spark, sf_dir).withColumn("everything", F.lit(0)), "everything"
    )
    return (
        pcs.selectExpr(
            "eigenvalues", f"posexplode(slice(components, 1, {n})) AS (i, loadings)"
        )
        .selectExpr("*", "posexplode(loadings) AS (j, loading)")
        .selectExpr(
            "i + 1 AS component",
            "j + 1 AS axis",
            "loading",
            "eigenvalues[i] AS component_variance",
            "aggregate(eigenvalues, 0D, (total, value) -> total + value) AS total_variance",
        )
    )


def embedding_label_components_approx(
    spark: SparkSession, sf_dir: str, n: int = 3
) -> DataFrame:
    """Approximate each label's top ``n`` principal components, at a cost linear in the vector dimension."""
    return (
        leading_components(
            _read_embeddings(spark, sf_dir).filter("label IS NOT NULL"), "label", n
        )
        .selectExpr("*", "posexplode(components) AS (i, loadings)")
        .selectExpr("*", "posexplode(loadings) AS (j, loading)")
        .selectExpr(
            "label",
            "i + 1 AS component",
            "j + 1 AS axis",
            "loading",
            "singular_values[i] AS singular_value",
            "eigenvalues[i] / total_variance AS variance_share",
        )
    )


def _read_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_embeddings(read_table(spark, sf_dir, "embeddings"))
