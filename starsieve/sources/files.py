"""Readers for the raw file formats: detections, points and numeric matrices.

These return only successfully parsed rows. To retain malformed lines, use :mod:`starsieve.jobs.loading`.
"""

from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.records import (
    IS_OK,
    parse_matrix_lines,
    parse_point_lines,
    parse_signal_lines,
)
from starsieve.sources.text import read_lines

OnMalformed = Literal["raise", "drop"]


def read_signals(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "raise"
) -> DataFrame:
    """Read space- or tab-delimited lines of ascension, declination, time and frequency."""
    return _filter_valid_records(
        read_lines(spark, path, parse_signal_lines), on_malformed
    )


def read_points(
    spark: SparkSession, path: str, dim: int = 6, on_malformed: OnMalformed = "raise"
) -> DataFrame:
    """Read the first ``dim`` comma-separated numbers of each line as ``x1``, ``x2``, ..."""
    return _filter_valid_records(
        read_lines(spark, path, partial(parse_point_lines, dim=dim)), on_malformed
    )


def read_matrix(
    spark: SparkSession, path: str, on_malformed: OnMalformed = "raise"
) -> DataFrame:
    """Read headerless numeric CSV of any width as ``cells``, with each row's position in its file as ``row_pos``."""
    return _filter_valid_records(
        parse_matrix_lines(read_lines(spark, path)), on_malformed
    )


def _filter_valid_records(parsed_df: DataFrame, on_malformed: OnMalformed) -> DataFrame:
    error_sql = "raise_error(format_string('Line %d of file %d is malformed: %s', line_no, file_id, status))"
    predicate = {"drop": IS_OK, "raise": f"IF({IS_OK}, true, {error_sql})"}[
        on_malformed
    ]
    return parsed_df.filter(predicate).drop("status", "line_text")
