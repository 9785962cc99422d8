"""Queries that load raw text files into typed tables."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.functions.vectors import unpack_sql
from starsieve.jobs.loading import (
    Loaded,
    load_matrix_files,
    load_point_files,
    load_signal_files,
    load_training_pairs,
)
from starsieve.operators.records import audit_training_files
from starsieve.plans.staging import as_text_files
from starsieve.sources.tables import FEATURE_DIM, TARGET_DIM, read_table
from starsieve.workspace import scratch_folder


def signal_file_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the detection files and return every line with its parsed values or quarantine reason."""
    output = output or scratch_folder(spark, "signals")
    path = as_text_files(spark, sf_dir, "signal_lines")
    return _union_records_and_rejects(load_signal_files(spark, path, output))


def point_file_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the point files and return every line with its coordinates or quarantine reason."""
    output = output or scratch_folder(spark, "points")
    path = as_text_files(spark, sf_dir, "point_lines")
    return _union_records_and_rejects(load_point_files(spark, path, output))


def matrix_file_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feature and target files as matrices of any width and return each cell with its row and column."""
    output = output or scratch_folder(spark, "matrices")

    def load_cells(side: str, table: str) -> DataFrame:
        rows = load_matrix_files(
            spark, as_text_files(spark, sf_dir, table), f"{output}/{side}"
        ).records
        return rows.selectExpr("*", "posexplode(cells) AS (i, cell_value)").selectExpr(
            f"'{side}' AS side", "file_id", "row_pos", "i + 1 AS col_no", "cell_value"
        )

    return load_cells("features", "feature_lines").union(
        load_cells("targets", "target_lines")
    )


def training_pair_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write the training table by joining each feature file to its target file on row position."""
    output = output or scratch_folder(spark, "training-pairs")
    pairs = load_training_pairs(
        *_read_training_lines(spark, sf_dir), output, FEATURE_DIM, TARGET_DIM
    ).records
    return pairs.selectExpr(
        "file_id",
        "row_pos",
        *unpack_sql("features", "x", FEATURE_DIM),
        *unpack_sql("targets", "y", TARGET_DIM),
    )


def training_file_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each feature file and its target file have equal row counts, and count malformed rows."""
    return audit_training_files(
        *_read_training_lines(spark, sf_dir), FEATURE_DIM, TARGET_DIM
    )


def _read_training_lines(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, sf_dir, "feature_lines"), read_table(
        spark, sf_dir, "target_lines"
    )


def _union_records_and_rejects(load_result: Loaded) -> DataFrame:
    records = load_result.records.selectExpr(
        "file_id", "line_no", "'ok' AS status", "* EXCEPT (file_id, line_no)"
    )
    rejects = load_result.quarantine.selectExpr(
        "file_id", "line_no", "reason AS status"
    )
    return records.unionByName(rejects, allowMissingColumns=True)
