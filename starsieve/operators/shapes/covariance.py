"""Per-group mean and sample covariance, computed in a single pass over the points."""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.vectors import Coordinates
from starsieve.operators.arrays import lists_to_matrix, matrix_to_lists, to_matrix

# Up to this many dimensions, each covariance entry is a SQL aggregate. The number of entries grows
# quadratically, so higher-dimensional vectors use matrix multiplication instead.
MAX_SQL_DIMENSIONS = 8

# A task flushes its partial aggregates once they contain this many values.
_BUFFERED_VALUES = 1 << 22

# Fan-in of the intermediate merge, so that no single task merges a group's partial aggregates from the whole cluster.
_TASKS_PER_MERGE = 512


def group_covariances(points: DataFrame, by: str) -> DataFrame:
    """Return one row per group with ``n_points``, ``centroid`` and ``covariance`` (upper triangle, row-major).

    The covariance is null unless the group has at least two distinct points.
    """
    coordinates = Coordinates.of(points)
    if coordinates.is_wide or coordinates.width > MAX_SQL_DIMENSIONS:
        return _covariances_by_matmul(points, by, *coordinates)
    return _covariances_by_sql(points, by, coordinates.columns)


def _covariances_by_sql(points: DataFrame, by: str, coord_cols: list[str]) -> DataFrame:
    upper_triangle = ", ".join(
        f"var_samp({a})" if a == b else f"covar_samp({a}, {b})"
        for a, b in combinations_with_replacement(coord_cols, 2)
    )
    # Rounding can give identical points a tiny nonzero variance, so compare their hashes to detect equality.
    return (
        points.withColumn("_fingerprint", F.xxhash64(*coord_cols))
        .groupBy(by)
        .agg(
            F.expr("count(*) AS n_points"),
            F.expr(
                f"array({', '.join(f'avg({column})' for column in coord_cols)}) AS centroid"
            ),
            F.expr(
                f"IF(min(_fingerprint) < max(_fingerprint), array({upper_triangle}), NULL) AS covariance"
            ),
        )
    )


class _Scatter(NamedTuple):
    """Count, mean and scatter matrix of a set of points. The matrix is exactly zero for identical points."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, points: np.ndarray) -> "_Scatter":
        offsets = points - points[0]
        mean_offset = offsets.mean(axis=0)
        offsets -= mean_offset
        return cls(len(points), points[0] + mean_offset, offsets.T @ offsets)

    def merge(self, other: "_Scatter") -> "_Scatter":
        n = self.n + other.n
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.n * other.n / n)
        return _Scatter(
            n,
            self.mean + delta * (other.n / n),
            self.products + other.products + between_scatter,
        )


def _covariances_by_matmul(
    points: DataFrame, by: str, coord_cols: list[str], width: int
) -> DataFrame:
    def to_record_batch(groups: dict[pa.Scalar, _Scatter]) -> pa.RecordBatch:
        counts, means, products = map(np.array, zip(*groups.values()))
        columns = [
            pa.array(list(groups)),
            counts,
            matrix_to_lists(means),
            matrix_to_lists(products),
        ]
        return pa.record_batch(columns, [by, "n", "mean", "products"])

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = {}
        for batch in batches:
            keys = batch.column(by).dictionary_encode()
            codes = keys.indices.to_numpy()
            group_points = np.split(
                to_matrix(batch.columns[1:])[codes.argsort()],
                np.bincount(codes).cumsum()[:-1],
            )
            for key, partial in zip(keys.dictionary, map(_Scatter.of, group_points)):
                groups[key] = groups[key].merge(partial) if key in groups else partial
                if len(groups) * width * width >= _BUFFERED_VALUES:
                    yield to_record_batch(groups)
                    groups = {}
        if groups:
            yield to_record_batch(groups)

    def merge_partials(batches: Iterator[pa.RecordBatch]) -> _Scatter:
        partials = (
            _Scatter(
                n.as_py(),
                mean.values.to_numpy(),
                lists_to_matrix(products.values, width),
            )
            for batch in batches
            for n, mean, products in zip(batch["n"], batch["mean"], batch["products"])
        )
        return reduce(_Scatter.merge, partials)

    def merge_partitions(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield to_record_batch({key[0]: merge_partials(batches)})

    def finalize_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = merge_partials(batches)
        upper_triangle = total.products[np.triu_indices(width)] / max(total.n - 1, 1)
        yield pa.record_batch(
            {
                by: pa.array(key),
                "n_points": [total.n],
                "centroid": matrix_to_lists(total.mean[None]),
                "covariance": matrix_to_lists(
                    upper_triangle[None], null=np.array([not upper_triangle.any()])
                ),
            }
        )

    key_field = f"{by} {points.schema[by].dataType.simpleString()}"
    partial_schema = (
        f"{key_field}, n long, mean array<double>, products array<array<double>>"
    )
    return (
        points.select(by, *coord_cols)
        .mapInArrow(aggregate_partition, partial_schema)
        .withColumn("_tasks", F.expr(f"spark_partition_id() DIV {_TASKS_PER_MERGE}"))
        .groupBy(by, "_tasks")
        .applyInArrow(merge_partitions, partial_schema)
        .groupBy(by)
        .applyInArrow(
            finalize_group,
            f"{key_field}, n_points long, centroid array<double>, covariance array<double>",
        )
    )
