"""Streaming jobs on points.

Late rows are accepted however late they arrive, so there is no watermark and all previously seen
IDs stay on disk in Spark's state store.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsieve.functions.vectors import numbered, vector_columns
from starsieve.jobs.object_summaries import MOMENT_FIELDS
from starsieve.operators.arrays import matrix_to_lists
from starsieve.operators.blocks import Blocks
from starsieve.operators.clustering.assignment import assign_clusters, within_limits
from starsieve.operators.clustering.centers import Centers, cluster_sums
from starsieve.operators.shapes.profile import cluster_moments
from starsieve.settings import BLOCK_ROWS
from starsieve.sources.store import Store, Table
from starsieve.sources.tables import POINT_DIM, clean_points
from starsieve.streaming.sink import commit_batches
from starsieve.workspace import materialize, temporary_tables

_COORDINATE_FIELDS = ", ".join(f"{axis} double" for axis in numbered("x", POINT_DIM))
_DAILY_KEYS = ["received_on", "cluster_no"]

_LABEL_TABLES = {
    "labelled": Table(
        f"point_id long, received_on date, {_COORDINATE_FIELDS}, cluster_no long, squared_distance double"
    ),
    "daily": Table(
        "received_on date, cluster_no long, n_points long, n_outliers long, cost double",
        _DAILY_KEYS,
    ),
}
_CENTER_TABLES = {
    "centers": Table(
        "received_on date, cluster_no long, n_points long, center array<double>, center_before array<double>",
        _DAILY_KEYS,
    )
}
_MOMENT_TABLES = {
    "daily": Table(
        f"object_id long, measured_on date, {MOMENT_FIELDS}",
        ["object_id", "measured_on"],
    )
}


def label_store(spark: SparkSession, output: str) -> Store:
    """Return the output store of :func:`label_points`, with tables ``labelled`` and ``daily``."""
    return Store(spark, output, _LABEL_TABLES)


def label_points(
    points: DataFrame, centers: Centers, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each point with its nearest center, and upsert counts and costs per day and cluster."""
    store = label_store(points.sparkSession, output)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        batch_df = materialize(batch_df)
        increments_df = batch_df.select(
            *_DAILY_KEYS,
            F.expr("1L AS n_points"),
            (~within_limits()).cast("long").alias("n_outliers"),
            F.expr("squared_distance AS cost"),
        )
        daily_df = (
            increments_df.unionByName(store.read("daily"), allowMissingColumns=True)
            .groupBy(*_DAILY_KEYS)
            .agg(
                *(
                    F.expr(f"sum({name}) AS {name}")
                    for name in ("n_points", "n_outliers", "cost")
                ),
                F.expr("bool_or(version IS NULL) AS has_changed"),
            )
        )
        return {"labelled": batch_df, "daily": daily_df.filter("has_changed")}

    return commit_batches(
        assign_clusters(_clean_points_with_date(points), centers),
        store,
        compute_changes,
        every,
    )


def center_store(spark: SparkSession, output: str) -> Store:
    """Return the output store of :func:`update_centers_daily`: table ``centers``, one row per date and cluster."""
    return Store(spark, output, _CENTER_TABLES)


def update_centers_daily(
    points: DataFrame, start: Centers, output: str, every: str | None = None
) -> StreamingQuery:
    """Update each center, one date at a time, to the running mean of all points ever assigned to it.

    Points are assigned using the centers from before their date, so a date may span any number of
    batches. Dates must arrive in order; an out-of-order date fails the query rather than being dropped.
    """
    store = center_store(points.sparkSession, output)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        with temporary_tables(store.spark) as write_temp:
            by_date_df = write_temp(
                batch_df.drop("point_id").hint("rebalance", "received_on"),
                partition_by=["received_on"],
            )
            days = sorted(
                day for (day,) in by_date_df.select("received_on").distinct().collect()
            )
            if not days:
                return {"centers": store.read("centers").limit(0)}
            model = _RunningCenters(store, start)
            rows = pa.concat_tables(
                [
                    model.add(day, by_date_df.filter(F.col("received_on") == day))
                    for day in days
                ]
            )
        return {"centers": store.spark.createDataFrame(rows).coalesce(1)}

    return commit_batches(
        _clean_points_with_date(points), store, compute_changes, every
    )


def moment_store(spark: SparkSession, output: str) -> Store:
    """Return the output store of :func:`track_daily_moments`, with table ``daily``."""
    return Store(spark, output, _MOMENT_TABLES)


def track_daily_moments(
    points: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each object's count, mean and scatter per ``measured_at`` date, including late-arriving points."""
    valid_df = clean_points(
        points.filter("object_id IS NOT NULL AND measured_at IS NOT NULL")
    )
    daily_df = cluster_moments(
        valid_df.withColumn("measured_on", F.to_date("measured_at")),
        "object_id",
        "measured_on",
    )
    store = moment_store(points.sparkSession, output)
    return commit_batches(
        daily_df,
        store,
        lambda batch_df: {"daily": batch_df},
        every,
        output_mode="update",
    )


def _clean_points_with_date(points: DataFrame) -> DataFrame:
    return (
        clean_points(points)
        .withColumn("received_on", F.to_date("received_at"))
        .drop("received_at")
    )


class _RunningCenters:
    """Cluster centers before and after the latest date, restored from the store's last committed state."""

    def __init__(self, store: Store, start: Centers):
        self.numbers = start.numbers
        latest_rows = (
            store.read("centers")
            .orderBy(F.desc("received_on"), "cluster_no")
            .take(len(start.numbers))
        )
        if latest_rows:
            self.day = latest_rows[0]["received_on"]
            self.sizes, self.before, self.after = (
                np.array([row[name] for row in latest_rows])
                for name in ("n_points", "center_before", "center")
            )
        else:
            self.day = date.min
            self.sizes = np.zeros(len(start.numbers), dtype=np.int64)
            self.before = self.after = start.coordinates

    def add(self, day: date, points: DataFrame) -> pa.Table:
        """Update the centers with one date's points and return the output rows for that date."""
        if day < self.day:
            raise ValueError(f"Points of {day} arrived after those of {self.day}.")
        if day > self.day:
            self.day, self.before = day, self.after
        prev_centers = self.before
        blocks = Blocks(
            points.select(*vector_columns(points)), POINT_DIM, BLOCK_ROWS.of(points)
        )
        sums = blocks.sum(lambda block: cluster_sums(block, prev_centers))
        counts, _, offsets = np.hsplit(sums.reshape(len(prev_centers), -1), [1, 2])
        self.sizes = self.sizes + counts.ravel().astype(np.int64)
        self.after = (
            self.after
            + (counts * (prev_centers - self.after) + offsets)
            / np.maximum(self.sizes, 1)[:, None]
        )
        return pa.table(
            {
                "received_on": [day] * len(prev_centers),
                "cluster_no": self.numbers,
                "n_points": self.sizes,
                "center": matrix_to_lists(self.after),
                "center_before": matrix_to_lists(prev_centers),
            }
        )
