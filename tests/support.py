"""Helpers for building small test inputs and comparing results."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from starsieve.functions.vectors import numbered


def fetch(df: DataFrame | pd.DataFrame) -> pd.DataFrame:
    """Collect to pandas. Nulls become NaN, so assert that the Spark result contains no actual NaN values."""
    if isinstance(df, pd.DataFrame):
        return df
    table = df.toArrow()
    pdf = table.to_pandas()
    assert pdf.isna().sum().tolist() == [column.null_count for column in table.columns]
    return pdf


def assert_same_rows(
    actual: DataFrame | pd.DataFrame,
    expected: DataFrame | pd.DataFrame,
    atol: float = 1e-9,
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance; other types must match exactly."""
    actual, expected = fetch(actual), fetch(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    sort_cols = sorted(actual.columns, key=lambda name: actual[name].dtype.kind == "f")
    actual, expected = (
        pdf.sort_values(sort_cols, ignore_index=True) for pdf in (actual, expected)
    )
    for name in actual.columns:
        if actual[name].dtype.kind == "f":
            rtol = 0 if name.endswith(("_id", "_no")) else 1e-9
            np.testing.assert_allclose(
                actual[name], expected[name].astype(float), rtol, atol, err_msg=name
            )
        else:
            assert actual[name].tolist() == expected[name].tolist(), name


def to_matrix(pdf: pd.DataFrame, prefix: str = "x", width: int = 6) -> np.ndarray:
    return pdf[numbered(prefix, width)].to_numpy()


def make_points_df(
    spark: SparkSession, points_by_label: Mapping[int | str, np.ndarray]
) -> DataFrame:
    """Build a DataFrame with ``point_id``, ``label`` and coordinate columns from a mapping of label to points."""
    points = np.vstack(list(points_by_label.values())).astype(float)
    pdf = pd.DataFrame(points, columns=numbered("x", points.shape[1]))
    pdf.insert(
        0,
        "label",
        np.repeat(
            list(points_by_label), [len(group) for group in points_by_label.values()]
        ),
    )
    return spark.createDataFrame(pdf.reset_index(names="point_id"))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the plan and return the number of rows scanned before filtering. The plan must have no shuffles."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    return sum(
        leaves.apply(i).metrics().apply("numOutputRows").value()
        for i in range(leaves.size())
    )
