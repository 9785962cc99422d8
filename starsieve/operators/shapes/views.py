"""Build scatter plot datasets for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.numeric import bin_sql
from starsieve.functions.vectors import numbered, vector_columns
from starsieve.operators.shapes.profile import cluster_sizes
from starsieve.operators.skew import join_summary
from starsieve.workspace import materialize

# Samples too large for Spark's map-side window group limit are first drawn from this many buckets per group.
_SAMPLE_BUCKETS = 1024


def scatter_view(points: DataFrame, axes: Sequence[str]) -> DataFrame:
    """Select the ids, the labels and only the raw or projected coordinates listed in ``axes``."""
    coordinate_cols = vector_columns(points, "x") + vector_columns(points, "pc")
    return points.select(*points.drop(*coordinate_cols).columns, *axes)


def scatter_density(
    points: DataFrame, by: str, axes: Sequence[str], bins: int = 30
) -> DataFrame:
    """Count each group's points in a grid of equal-width bins, ``bin1``, ``bin2``, ..., over the group's range.

    Points with a null on any of the axes are dropped, and empty bins are omitted.
    """
    valid_points = materialize(points.select(by, *axes).dropna())
    ranges = valid_points.groupBy(by).agg(
        F.count("*").alias("n"),
        *(
            F.expr(f"{agg_func}({axis}) AS {agg_func}_{axis}")
            for axis in axes
            for agg_func in ("min", "max")
        ),
    )
    bin_cols = (
        F.expr(
            f"IF(min_{axis} < max_{axis}, {bin_sql(axis, f'min_{axis}', f'max_{axis}', bins)}, 0) AS {name}"
        )
        for axis, name in zip(axes, numbered("bin", len(axes)))
    )
    return (
        join_summary(valid_points, ranges, [by], "n")
        .groupBy(by, *bin_cols)
        .agg(F.count("*").alias("n_points"))
    )


def scatter_sample(
    points: DataFrame, by: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` points per group, adding ``sample_no`` and the group's ``n_points``.

    The points with the lowest hash of ``point_id`` are selected, so the sample is deterministic regardless of
    partitioning. Spark keeps only ``size`` rows per group and task before the shuffle.
    """
    sample_hash = F.xxhash64("point_id", F.lit(seed))

    def take_lowest_hashes(df: DataFrame, *partition_cols) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(sample_hash, "point_id")
        )
        return df.withColumn("sample_no", rank).filter(F.col("sample_no") <= size)

    group_limit_threshold = int(
        points.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    candidates = (
        points
        if size <= group_limit_threshold
        else take_lowest_hashes(points, by, F.pmod(sample_hash, F.lit(_SAMPLE_BUCKETS)))
    )
    return take_lowest_hashes(candidates, by).join(cluster_sizes(points, by), by)
