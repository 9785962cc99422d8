"""Clustering quality metrics. Any number of named centre sets are evaluated in the same passes over the points."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import Coordinates, numbered
from starsieve.operators.arrays import matrix_to_lists, create_model_df, to_matrix
from starsieve.operators.clustering.centers import (
    Centers,
    cluster_sums,
    mean_shifts,
    nearest_center,
)

_CLUSTER_KEYS = ["center_set", "cluster_no"]


def cluster_totals(points: DataFrame, center_sets: Mapping[str, Centers]) -> DataFrame:
    """Return one row per centre of each ``center_set``, with aggregates over the points nearest to it.

    The aggregates are ``n_points``, ``cost`` (sum of squared distances to the ``center``) and the summed
    offsets from the centre, ``offset1``, ``offset2``, ... They are all zero for an empty cluster.
    """
    coord_cols, n_dims = Coordinates.of(points)
    sum_cols = ["n_points", "cost", *numbered("offset", n_dims)]
    keys = {
        "center_set": pa.array(
            [name for name, centers in center_sets.items() for _ in centers.numbers],
            pa.string(),
        ),
        "cluster_no": np.concatenate(
            [centers.numbers for centers in center_sets.values()]
        ),
    }
    coordinates = [centers.coordinates for centers in center_sets.values()]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = np.zeros((len(keys["cluster_no"]), len(sum_cols)))
        for batch in batches:
            matrix = to_matrix(batch.columns)
            partial_sums += np.concatenate(
                [cluster_sums(matrix, centers) for centers in coordinates]
            )
        yield pa.record_batch(keys | dict(zip(sum_cols, partial_sums.T)))

    schema = "center_set string, cluster_no long, " + ", ".join(
        f"{name} double" for name in sum_cols
    )
    totals = (
        points.select(*coord_cols)
        .mapInArrow(sum_partition, schema)
        .groupBy(*_CLUSTER_KEYS)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in sum_cols))
    )
    return (
        create_model_df(
            points.sparkSession,
            keys | {"center": matrix_to_lists(np.concatenate(coordinates))},
        )
        .join(totals, _CLUSTER_KEYS, "left")
        .fillna(0, sum_cols)
        .withColumn("n_points", F.col("n_points").cast("long"))
    )


def clustering_cost(points: DataFrame, center_sets: Mapping[str, Centers]) -> DataFrame:
    """Compute the sum of squared distances from the points to their nearest centre, per centre set."""
    return (
        cluster_totals(points, center_sets)
        .groupBy("center_set")
        .agg(
            F.expr("count(*) AS n_centers"),
            F.expr("count_if(n_points > 0) AS n_used"),
            F.expr("sum(n_points) AS n_points"),
            F.expr("sum(cost) AS cost"),
        )
    )


def silhouette(points: DataFrame, center_sets: Mapping[str, Centers]) -> DataFrame:
    """Compute the mean silhouette score per centre set, using squared Euclidean distance.

    The score is null if fewer than two clusters are non-empty.

    A point's mean squared distance to a cluster is its squared distance to the cluster's mean plus
    the cluster's variance. Two passes therefore give the exact score without pairwise distances.
    """
    coord_cols = Coordinates.of(points).columns
    totals = (
        cluster_totals(points, center_sets)
        .drop("center")
        .toArrow()
        .sort_by("cluster_no")
        .to_pandas()
    )
    sums = {
        name: totals[totals["center_set"] == name]
        .drop(columns=_CLUSTER_KEYS)
        .to_numpy()
        for name in center_sets
    }
    set_names = pa.array(list(center_sets), pa.string())
    n_used = np.array([np.count_nonzero(sums[name][:, 0]) for name in center_sets])

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, counts = np.zeros((2, len(set_names)))
        for batch in batches:
            matrix = to_matrix(batch.columns)
            counts += len(matrix)
            for i, (name, centers) in enumerate(center_sets.items()):
                if n_used[i] > 1:
                    scores[i] += _silhouette_samples(
                        matrix, centers.coordinates, sums[name]
                    ).sum()
        yield pa.record_batch({"center_set": set_names, "score": scores, "n": counts})

    mean_scores = (
        points.select(*coord_cols)
        .mapInArrow(score_partition, "center_set string, score double, n double")
        .groupBy("center_set")
        .agg(F.expr("try_divide(sum(score), sum(n)) AS mean_score"))
    )
    return (
        create_model_df(
            points.sparkSession, {"center_set": set_names, "n_used": n_used}
        )
        .join(mean_scores, "center_set", "left")
        .selectExpr(
            "center_set", "n_used", "IF(n_used > 1, mean_score, NULL) AS silhouette"
        )
    )


def _silhouette_samples(
    points: np.ndarray, centers: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    sizes, shifts = sums[:, 0], mean_shifts(sums)
    means = centers + shifts
    variances = np.maximum(
        sums[:, 1] / np.maximum(sizes, 1) - np.square(shifts).sum(axis=1), 0
    )
    variances[sizes == 0] = np.inf

    labels = nearest_center(points, centers)
    origin = np.average(means, axis=0, weights=sizes)
    relative_dist = (points - origin) @ (-2 * (means - origin).T) + (
        np.square(means - origin).sum(axis=1) + variances
    )
    relative_dist[np.arange(len(points)), labels] = np.inf
    neighbor_labels = relative_dist.argmin(axis=1)

    intra, inter = (
        np.square(points - means[idx]).sum(axis=1) + variances[idx]
        for idx in (labels, neighbor_labels)
    )
    intra *= sizes[labels] / np.maximum(sizes[labels] - 1, 1)
    max_dist = np.maximum(intra, inter)
    return np.divide(
        inter - intra,
        max_dist,
        out=np.zeros(len(points)),
        where=(sizes[labels] > 1) & (max_dist > 0),
    )
