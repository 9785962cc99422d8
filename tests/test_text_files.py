"""Tests for raw text file I/O. The malformed lines are synthetic."""

import gzip

import pytest
from pyspark.errors import SparkRuntimeException

from starsieve.sources.files import read_matrix, read_points, read_signals
from starsieve.sources.tables import read_table


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 700)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_malformed_line_raises_unless_drop_mode_is_set(spark, tmp_path):
    (tmp_path / "sky.dat").write_text(" 1\t2  3e1 .5 \n1 2 3\n")
    assert read_signals(spark, str(tmp_path), on_malformed="drop").collect() == [
        (0, 1, 1, 2, 30, 0.5)
    ]
    with pytest.raises(
        SparkRuntimeException, match="Line 2 of file 0 is malformed: field_count"
    ):
        read_signals(spark, str(tmp_path)).collect()


def test_read_points_ignores_extra_fields_and_read_matrix_preserves_positions(
    spark, tmp_path
):
    (tmp_path / "rows.csv").write_text("\n1, 2\n3,4,note\n\n5,6\n7\n")
    points = read_points(spark, str(tmp_path), dim=2, on_malformed="drop")
    assert sorted(points.select("x1", "x2").collect()) == [(1, 2), (3, 4), (5, 6)]
    matrix = read_matrix(spark, str(tmp_path), on_malformed="drop")
    assert sorted(matrix.select("row_pos", "cells").collect()) == [
        (0, [1, 2]),
        (2, [5, 6]),
        (3, [7, None]),
    ]
