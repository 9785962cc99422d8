"""Output tables of batch jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsieve.sources.store import Store, Table

_SUMMARY_TABLES = {
    "clusters": Table(
        "cluster_no long, n_points long, centroid array<double>, variance_shares array<double>",
        partition_by=["cluster_no"],
    )
}


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_cluster_summary(summary_df: DataFrame, path: str) -> None:
    """Write each cluster's size, centroid and explained variance ratios, partitioned by cluster.

    Each write atomically replaces the whole table, removing clusters that no longer exist.
    """
    Store(summary_df.sparkSession, path, _SUMMARY_TABLES).replace(
        {"clusters": summary_df}
    )


def read_cluster_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest cluster summary written to ``path``."""
    return Store(spark, path, _SUMMARY_TABLES).read("clusters").drop("version")
