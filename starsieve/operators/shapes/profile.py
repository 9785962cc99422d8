"""Per-group summary statistics: size, centroid, variance and the distribution of distances to the centroid."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import bin_sql, double_sql
from starsieve.functions.vectors import (
    euclidean_distance,
    numbered,
    squared_distance_sql,
    vector_columns,
)
from starsieve.operators.skew import GroupSummary, join_summary
from starsieve.workspace import materialize

# Distances, and differences between distances, below this are treated as floating-point error.
NEGLIGIBLE_DISTANCE = 1e-6
_NEGLIGIBLE_DISTANCE_SQL = double_sql(NEGLIGIBLE_DISTANCE)


def cluster_sizes(points: DataFrame, by: str) -> DataFrame:
    """Count the points in each group as ``n_points``."""
    return points.groupBy(by).agg(F.count("*").alias("n_points"))


def cluster_moments(points: DataFrame, *by: str) -> DataFrame:
    """Compute each group's ``n_points``, mean (``c1``, ``c2``, ...) and ``scatter``.

    The scatter is the sum of squared distances to the mean. It is accumulated around running
    means, so it is numerically stable even for groups far from the origin.
    """
    coord_cols = vector_columns(points)
    return points.groupBy(*by).agg(
        F.expr("count(*) AS n_points"),
        *(
            F.expr(f"avg({axis}) AS {mean}")
            for axis, mean in zip(coord_cols, numbered("c", len(coord_cols)))
        ),
        F.expr(
            f"count(*) * ({' + '.join(f'var_pop({axis})' for axis in coord_cols)}) AS scatter"
        ),
    )


def merge_moments(existing: DataFrame, updates: DataFrame, by: str) -> DataFrame:
    """Combine the moments of each group in ``updates`` with its moments in ``existing``.

    Only groups in ``updates`` are returned, and ``merge_action`` marks each as inserted or updated.
    Uses the pairwise update formula of Chan, Golub and LeVeque (1983).
    """
    mean_cols = vector_columns(updates, "c")
    old_moments = existing.selectExpr(
        by, *(f"{name} AS old_{name}" for name in ("n_points", "scatter", *mean_cols))
    )
    update_weight = "(n_points / (n_points + old_n_points))"
    between_scatter = f"{squared_distance_sql(mean_cols, [f'old_{mean}' for mean in mean_cols])} * old_n_points * {update_weight}"
    return updates.join(old_moments, by, "left").selectExpr(
        by,
        "n_points + coalesce(old_n_points, 0) AS n_points",
        *(
            f"coalesce(old_{mean} + ({mean} - old_{mean}) * {update_weight}, {mean}) AS {mean}"
            for mean in mean_cols
        ),
        f"scatter + coalesce(old_scatter + {between_scatter}, 0) AS scatter",
        "IF(old_n_points IS NULL, 'inserted', 'updated') AS merge_action",
    )


def with_total_variance(moments: DataFrame) -> DataFrame:
    """Replace ``scatter`` with ``total_variance``, the sum of the per-axis sample variances."""
    return moments.withColumn(
        "scatter", F.expr("try_divide(scatter, n_points - 1)")
    ).withColumnRenamed("scatter", "total_variance")


def cluster_centroids(points: DataFrame, by: str) -> DataFrame:
    """Compute each group's ``n_points`` and centroid (``c1``, ``c2``, ...)."""
    return cluster_moments(points, by).drop("scatter")


def axis_variances(points: DataFrame, by: str) -> DataFrame:
    """Compute the sample variance per group and ``axis``. It is null for single-point groups."""
    variances = ", ".join(f"var_samp({axis})" for axis in vector_columns(points))
    return (
        points.groupBy(by)
        .agg(F.expr("count(*) AS n_points"), F.expr(f"array({variances}) AS variances"))
        .selectExpr(by, "n_points", "posexplode(variances) AS (i, axis_variance)")
        .selectExpr(by, "i + 1 AS axis", "n_points", "axis_variance")
    )


def center_points(points: DataFrame, by: str) -> DataFrame:
    """Subtract the group centroid from each point and add the point's ``distance`` to that centroid."""
    coord_cols = vector_columns(points)
    mean_cols = dict(zip(coord_cols, numbered("c", len(coord_cols))))
    return join_summary(points, cluster_centroids(points, by), [by], "n_points").select(
        *(
            (
                F.expr(f"{name} - {mean_cols[name]} AS {name}")
                if name in mean_cols
                else name
            )
            for name in points.columns
        ),
        euclidean_distance(coord_cols, list(mean_cols.values())).alias("distance"),
    )


def radial_stats(points: DataFrame, by: str) -> DataFrame:
    """Compute the mean and population standard deviation of each group's centroid distances, and its ``radius``.

    The radius excludes points located at the centroid, and is null if there are no others.
    """
    return (
        center_points(points, by)
        .selectExpr(
            by, f"IF(distance < {_NEGLIGIBLE_DISTANCE_SQL}, 0D, distance) AS distance"
        )
        .groupBy(by)
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr("avg(distance) AS distance_mean"),
            F.expr("stddev_pop(distance) AS distance_std"),
            F.expr("avg(nullif(distance, 0D)) AS radius"),
        )
    )


def sphere_radius(points: DataFrame, by: str) -> DataFrame:
    """Compute each group's ``radius`` as the mean of its nonzero distances to the centroid."""
    return radial_stats(points, by).select(by, "radius")


def distance_histogram(points: DataFrame, by: str, bins: int = 30) -> DataFrame:
    """Compute an equal-width histogram of each group's distances to its centroid, including empty bins.

    If all distances are equal, the range extends 0.5 to either side and every point falls in the middle bin.
    """
    distances = materialize(center_points(points, by).select(by, "distance"))
    ranges = GroupSummary(
        distances.groupBy(by)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(distance) AS near"),
            F.expr("max(distance) AS far"),
        )
        .selectExpr("*", f"far - near < {_NEGLIGIBLE_DISTANCE_SQL} AS is_flat")
        .selectExpr(
            "*",
            "IF(is_flat, near - 0.5D, near) AS low",
            "IF(is_flat, near + 0.5D, far) AS high",
        ),
        "n",
    )
    counts = (
        ranges.attach(distances, [by])
        .groupBy(
            by,
            F.expr(
                f"IF(is_flat, {bins // 2}, {bin_sql('distance', 'low', 'high', bins)}) AS bin_no"
            ),
        )
        .count()
    )
    return (
        ranges.table.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .join(counts, [by, "bin_no"], "left")
        .selectExpr(
            by,
            "bin_no",
            f"low + (high - low) * bin_no / {bins} AS bin_low",
            f"low + (high - low) * (bin_no + 1) / {bins} AS bin_high",
            "coalesce(count, 0) AS n_points",
        )
    )


def distance_quantiles(
    points: DataFrame, by: str, percents: Sequence[int], accuracy: int = 1000
) -> DataFrame:
    """Compute approximate percentiles of each group's centroid distances, with relative rank error ``1 / accuracy``."""
    percent_array = f"array({', '.join(map(str, percents))})"
    probability_array = (
        f"array({', '.join(double_sql(percent / 100) for percent in percents)})"
    )
    return (
        center_points(points, by)
        .groupBy(by)
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr(
                f"percentile_approx(distance, {probability_array}, {accuracy}) AS found"
            ),
        )
        .selectExpr(by, "n_points", "posexplode(found) AS (i, distance)")
        .selectExpr(by, f"{percent_array}[i] AS pct", "n_points", "distance")
    )


def find_outliers(points: DataFrame, by: str, n_stddevs: float = 3.0) -> DataFrame:
    """Return the points whose ``distance`` to their centroid exceeds the group's ``cutoff``.

    The cutoff is the mean distance plus ``n_stddevs`` population standard deviations. Both statistics
    are computed over all points, including the outliers.
    """
    distances = materialize(center_points(points, by).drop(*vector_columns(points)))
    cutoffs = distances.groupBy(by).agg(
        F.expr("count(*) AS n_points"),
        F.expr(
            f"avg(distance) + {double_sql(n_stddevs)} * stddev_pop(distance) AS cutoff"
        ),
    )
    return (
        join_summary(distances, cutoffs, [by], "n_points")
        .filter(f"distance - cutoff > {_NEGLIGIBLE_DISTANCE_SQL}")
        .select(*distances.columns, "cutoff")
    )
