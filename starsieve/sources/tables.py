"""Schemas and row validation rules for the input tables.

Rows with the same id are treated as duplicates and counted once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.numeric import finite_or_null, finite_sql, null_to_nan_sql
from starsieve.functions.vectors import to_wide_vector, finite_vector_sql, numbered

POINT_DIM = 6
EMBEDDING_DIM = 64
FEATURE_DIM = 3
TARGET_DIM = 4

# An object's points are shuffled in blocks of 2 ** 14 consecutive ids.
ID_BLOCK_BITS = 14

_LINE_SCHEMA = "file_id long, line_no long, line_text string"

SCHEMAS = {
    "signal_lines": _LINE_SCHEMA,
    "point_lines": _LINE_SCHEMA,
    "feature_lines": _LINE_SCHEMA,
    "target_lines": _LINE_SCHEMA,
    "radio_signals": (
        "signal_id long, ascension double, declination double, t double, frequency double, "
        "received_at timestamp_ntz"
    ),
    "space_points": "point_id long, features array<double>, received_at timestamp_ntz",
    "object_points": "point_id long, object_id long, features array<double>, measured_at timestamp_ntz",
    "center_sets": "center_set string, cluster_no long, center array<double>",
    "orbit_samples": "row_id long, features array<double>, targets array<double>",
    "network_units": (
        "network string, layer_no long, unit_no long, activation string, bias double, weights array<double>"
    ),
    "plate_cells": (
        "plate_id long, snapshot_no long, r long, c long, temperature double, received_at timestamp_ntz"
    ),
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def filter_located_signals(signals: DataFrame) -> DataFrame:
    """Keep rows with a finite position and frequency, without deduplicating. A non-finite ``t`` is set to null."""
    return signals.filter(
        finite_sql("ascension", "declination", "frequency")
    ).withColumn("t", finite_or_null("t"))


def clean_signals(signals: DataFrame) -> DataFrame:
    """Return deduplicated detections with a finite position and frequency."""
    return filter_located_signals(signals).dropDuplicates(["signal_id"])


def clean_points(points: DataFrame) -> DataFrame:
    """Return deduplicated points with six finite coordinates, unpacked into ``x1`` to ``x6``."""
    return _with_coordinates(points).dropDuplicates(["point_id"])


def clean_object_points(points: DataFrame) -> DataFrame:
    """Return deduplicated valid points that belong to an object: ``object_id``, ``point_id`` and ``x1`` to ``x6``.

    Deduplicating on ``point_id`` alone would spread every object across all partitions, making partial
    aggregation ineffective for downstream per-object aggregates. Grouping by blocks of consecutive ids
    co-locates small objects, splits large ones into bounded chunks, and still deduplicates map-side.
    """
    return (
        _with_coordinates(points.filter("object_id IS NOT NULL"))
        .groupBy("object_id", F.shiftright("point_id", ID_BLOCK_BITS))
        .agg(
            F.collect_set(F.struct("point_id", *numbered("x", POINT_DIM))).alias("run")
        )
        .selectExpr("object_id", "inline(run)")
    )


def clean_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return rows with 64 finite values, converted to double-precision wide vectors."""
    valid_df = embeddings.filter(finite_vector_sql("embedding", EMBEDDING_DIM))
    return valid_df.select(
        "vec_id", "label", to_wide_vector("embedding", EMBEDDING_DIM)
    )


def clean_samples(samples: DataFrame) -> DataFrame:
    """Return deduplicated samples with three finite ``features`` and four finite ``targets``."""
    return (
        samples.filter(finite_vector_sql("features", FEATURE_DIM))
        .filter(finite_vector_sql("targets", TARGET_DIM))
        .dropDuplicates(["row_id"])
    )


def _with_coordinates(points: DataFrame) -> DataFrame:
    coord_exprs = (
        f"{null_to_nan_sql(f'get(features, {i})')} AS {name}"
        for i, name in enumerate(numbered("x", POINT_DIM))
    )
    return points.filter(finite_vector_sql("features", POINT_DIM)).selectExpr(
        "* EXCEPT (features)", *coord_exprs
    )
