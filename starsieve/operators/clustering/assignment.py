"""Assign points to the nearest of the given cluster centers and filter outliers."""

from collections.abc import Mapping
from types import MappingProxyType

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql
from starsieve.functions.vectors import (
    Coordinates,
    elements_sql,
    euclidean_distance,
    numbered,
    squared_distance_sql,
    vector_columns,
)
from starsieve.operators.arrays import to_matrix
from starsieve.operators.clustering.centers import Centers, nearest_center

# Inclusive upper bounds on the first three coordinates.
UPPER_LIMITS = MappingProxyType({"x1": 90.0, "x2": 90.0, "x3": 90.0})

# Distances are unrolled into generated JVM code up to this many terms (centers x dimensions).
# Beyond that, the generated code is too large to compile efficiently and matrix multiplication is faster.
MAX_UNROLLED_TERMS = 64


def assign_clusters(points_df: DataFrame, centers: Centers) -> DataFrame:
    """Add the ``cluster_no`` of the nearest center and the ``squared_distance`` to it, without a shuffle.

    Ties resolve to the lowest cluster number. Supports streaming DataFrames.
    """
    coordinates = Coordinates.of(points_df)
    if centers.coordinates.shape[1] != coordinates.width:
        raise ValueError(
            f"The centres have {centers.coordinates.shape[1]} axes, the points {coordinates.width}."
        )
    should_unroll = (
        not coordinates.is_wide and 0 < centers.coordinates.size <= MAX_UNROLLED_TERMS
    )
    find_nearest = _nearest_unrolled if should_unroll else _nearest_by_matmul
    return points_df.withColumn(
        "_nearest", find_nearest(coordinates.columns, centers)
    ).select(*points_df.columns, "_nearest.cluster_no", "_nearest.squared_distance")


def within_limits(upper_limits: Mapping[str, float] = UPPER_LIMITS) -> Column:
    """Return a predicate that is true when every column in ``upper_limits`` is at or below its limit."""
    return F.expr(
        " AND ".join(
            [
                "true",
                *(
                    f"{axis} <= {double_sql(limit)}"
                    for axis, limit in upper_limits.items()
                ),
            ]
        )
    )


def drop_outliers(
    points_df: DataFrame, upper_limits: Mapping[str, float] = UPPER_LIMITS
) -> DataFrame:
    """Keep only the points within the upper limits."""
    return points_df.filter(within_limits(upper_limits))


def get_cluster_members(
    points_df: DataFrame, cluster_no: int, label_col: str = "cluster_no"
) -> DataFrame:
    """Return the points in one cluster, without the label column."""
    return points_df.filter(F.col(label_col) == cluster_no).drop(label_col)


def measure_trim_effect(
    points_df: DataFrame,
    centers: Centers,
    upper_limits: Mapping[str, float] = UPPER_LIMITS,
) -> DataFrame:
    """Count the outliers in each cluster and measure how far removing them shifts its mean.

    ``centroid_shift`` is the distance from the untrimmed mean to the trimmed mean. ``center_offset`` is the
    distance from the given center to the trimmed mean.
    """
    axes = vector_columns(points_df)
    mean_cols = numbered("before", len(axes))
    trimmed_mean_cols = numbered("after", len(axes))
    cluster_stats_df = (
        assign_clusters(points_df, centers)
        .withColumn("is_kept", within_limits(upper_limits))
        .groupBy("cluster_no")
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("count_if(NOT is_kept) AS n_outliers"),
            *(F.expr(f"avg({axis}) AS {name}") for axis, name in zip(axes, mean_cols)),
            *(
                F.expr(f"avg({axis}) FILTER (WHERE is_kept) AS {name}")
                for axis, name in zip(axes, trimmed_mean_cols)
            ),
        )
    )
    return (
        centers.to_table(points_df.sparkSession)
        .join(cluster_stats_df, "cluster_no", "left")
        .select(
            "cluster_no",
            F.expr("coalesce(n_points, 0) AS n_points"),
            F.expr("coalesce(n_outliers, 0) AS n_outliers"),
            euclidean_distance(mean_cols, trimmed_mean_cols).alias("centroid_shift"),
            euclidean_distance(
                elements_sql("center", len(axes)), trimmed_mean_cols
            ).alias("center_offset"),
        )
    )


def _nearest_unrolled(axes: list[str], centers: Centers) -> Column:
    distance_exprs = [
        f"struct({squared_distance_sql(axes, list(map(double_sql, center)))} AS squared_distance, "
        f"{cluster_no}L AS cluster_no)"
        for cluster_no, center in zip(*centers)
    ]
    return F.expr(
        f"least({', '.join(distance_exprs)})"
        if len(distance_exprs) > 1
        else distance_exprs[0]
    )


def _nearest_by_matmul(axes: list[str], centers: Centers) -> Column:
    cluster_numbers, coordinates = centers

    @F.arrow_udf("squared_distance double, cluster_no long")
    def find_nearest(*columns: pa.Array) -> pa.Array:
        points = to_matrix(columns)
        indices = nearest_center(points, coordinates)
        squared_distance = np.square(points - coordinates[indices]).sum(axis=1)
        return pa.StructArray.from_arrays(
            [squared_distance, cluster_numbers[indices]],
            ["squared_distance", "cluster_no"],
        )

    return find_nearest(*axes)
