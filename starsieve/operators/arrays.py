"""Conversions between Arrow batches and NumPy arrays for the numeric kernels that run in Spark tasks."""

from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


def to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack non-null numeric columns, or columns of equal-length numeric lists, horizontally into one matrix.

    The result is column-major, which suits the tall, narrow matrices that the kernels process.
    """
    arrays = [
        (
            column.flatten().to_numpy().reshape(len(column), -1).T
            if pa.types.is_list(column.type)
            else column.to_numpy()
        )
        for column in columns
    ]
    return np.vstack(arrays, dtype=np.float64).T


def lists_to_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Convert lists of length ``width`` to the rows of a matrix, skipping null lists."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def matrix_to_lists(values: np.ndarray, null: np.ndarray | None = None) -> pa.ListArray:
    """Convert each row of ``values`` to a list, nested for extra dimensions. Rows masked by ``null`` become null."""
    n_rows, width = values.shape[:2]
    child_values = values.reshape(n_rows * width, *values.shape[2:])
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width,
        (
            matrix_to_lists(child_values)
            if child_values.ndim > 1
            else pa.array(child_values)
        ),
        mask=None if null is None else pa.array(null),
    )


def list_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def create_model_df(
    spark: SparkSession, columns: Mapping[str, np.ndarray | pa.Array]
) -> DataFrame:
    """Create a DataFrame from small in-memory model data, such as centers, weights or training history."""
    return spark.createDataFrame(pa.table(dict(columns)))
