"""Queries that replay a full table through a streaming job and return the job's output.

The table is split into several batches, and the job is stopped and restarted between them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.functions.vectors import unpack_sql
from starsieve.operators.shapes.profile import with_total_variance
from starsieve.plans.regression import PREDICTION_COLUMNS
from starsieve.sources.models import read_center_set, read_network
from starsieve.sources.tables import POINT_DIM, read_table
from starsieve.streaming import plates, points, scoring, signals
from starsieve.streaming.replay import split_by_time, split_by_hash, replay_batches
from starsieve.workspace import scratch_folder


def stream_signal_file_load(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest a stream of detection lines and return the loaded and rejected line counts per file."""
    output = output or scratch_folder(spark, "loaded-signals")
    batches = split_by_hash(
        read_table(spark, sf_dir, "signal_lines"), "file_id", "line_no"
    )
    replay_batches(batches, partial(signals.load_signal_lines, output=output))
    store = signals.ingest_store(spark, output)
    return (
        store.read("records")
        .unionByName(store.read("quarantine"), allowMissingColumns=True)
        .groupBy("file_id")
        .agg(
            F.expr("count(t) AS n_loaded"),
            F.expr("count(reason) AS n_rejected"),
            F.expr("min(t) AS first_t"),
            F.expr("max(t) AS last_t"),
        )
    )


def stream_densest_source(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Track the densest source over a stream of detections and return the latest result."""
    output = output or scratch_folder(spark, "densest-source")
    replay_batches(
        _signal_batches(spark, sf_dir),
        partial(signals.track_densest_source, output=output),
    )
    return signals.read_latest_densest_source(
        signals.densest_source_store(spark, output)
    )


def stream_repeat_alerts(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return alerts for detections that repeat one seen at the same site within the previous minute."""
    output = output or scratch_folder(spark, "repeat-alerts")
    replay_batches(
        _signal_batches(spark, sf_dir),
        partial(signals.raise_repeat_alerts, output=output),
    )
    return signals.alert_store(spark, output).read("alerts").drop("version")


def stream_cluster_labeling(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Assign incoming points to clusters and return the daily counts and costs used to detect model drift."""
    output = output or scratch_folder(spark, "labelled-points")
    centers = read_center_set(spark, sf_dir, "rough_6")
    batches = split_by_hash(read_table(spark, sf_dir, "space_points"), "point_id")
    replay_batches(
        batches, partial(points.label_points, centers=centers, output=output)
    )
    return points.label_store(spark, output).read("daily").drop("version")


def stream_kmeans_update(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the cluster centers after each day of points, updated incrementally without refitting."""
    output = output or scratch_folder(spark, "daily-centers")
    initial_centers = read_center_set(spark, sf_dir, "random_6")
    batches = split_by_time(read_table(spark, sf_dir, "space_points"), "received_at")
    replay_batches(
        batches,
        partial(points.update_centers_daily, start=initial_centers, output=output),
    )
    centers = points.center_store(spark, output).read("centers")
    return centers.selectExpr(
        "received_on", "cluster_no", "n_points", *unpack_sql("center", "c", POINT_DIM)
    )


def stream_object_daily_moments(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each object's daily mean and variance, accounting for late-arriving points."""
    output = output or scratch_folder(spark, "daily-moments")
    batches = split_by_hash(read_table(spark, sf_dir, "object_points"), "point_id")
    replay_batches(batches, partial(points.track_daily_moments, output=output))
    return with_total_variance(
        points.moment_store(spark, output).read("daily").drop("version")
    )


def stream_regressor_scoring(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Score incoming samples with the ``small`` network, including the error where targets are known."""
    output = output or scratch_folder(spark, "stream-scores")
    network = read_network(spark, sf_dir, "small")
    batches = split_by_hash(read_table(spark, sf_dir, "orbit_samples"), "row_id")
    replay_batches(
        batches, partial(scoring.score_samples, network=network, output=output)
    )
    return scoring.read_scores(spark, output).selectExpr(
        "row_id", *PREDICTION_COLUMNS, "mae"
    )


def stream_plate_latest(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest known temperature of each plate cell, from strips that arrive out of order."""
    output = output or scratch_folder(spark, "latest-cells")
    replay_batches(
        _plate_row_batches(spark, sf_dir),
        partial(plates.track_latest_readings, output=output),
    )
    return plates.latest_readings_store(spark, output).read("cells").drop("version")


def stream_plate_settling(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each plate's first snapshot with a maximum change of at most 0.01, accounting for late data."""
    output = output or scratch_folder(spark, "plate-settling")
    replay_batches(
        _plate_row_batches(spark, sf_dir), partial(plates.track_settling, output=output)
    )
    return plates.convergence_store(spark, output).read("plates").drop("version")


def _signal_batches(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return split_by_time(read_table(spark, sf_dir, "radio_signals"), "received_at")


def _plate_row_batches(spark: SparkSession, sf_dir: str) -> list[DataFrame]:
    return split_by_hash(
        read_table(spark, sf_dir, "plate_cells"), "plate_id", "snapshot_no", "r"
    )
