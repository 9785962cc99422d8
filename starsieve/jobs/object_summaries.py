"""Incrementally maintain a table of per-object summary statistics as new points arrive."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.functions.vectors import numbered
from starsieve.operators.shapes.profile import cluster_moments, merge_moments
from starsieve.operators.skew import broadcast_if_small, filter_to_range_of
from starsieve.sources.store import Store, Table
from starsieve.sources.tables import POINT_DIM
from starsieve.workspace import materialize

MOMENT_FIELDS = f"n_points long, {', '.join(f'{name} double' for name in numbered('c', POINT_DIM))}, scatter double"

_TABLES = {
    "summaries": Table(
        f"object_id long, {MOMENT_FIELDS}, merge_action string", keys=["object_id"]
    ),
    "merged_ids": Table("point_id long"),
}


def open_summary_store(spark: SparkSession, path: str) -> Store:
    """Open the store at ``path``. Its ``summaries`` table holds each object's count, mean and scatter."""
    return Store(spark, path, _TABLES)


def merge_object_points(store: Store, points: DataFrame) -> None:
    """Merge deduplicated points into their objects' summaries without rereading historical coordinates.

    The merge is idempotent: point ids are committed together with the summaries, so a replayed point is
    ignored regardless of which batch it arrives in.
    """
    if store.version >= 0:
        points = materialize(points)
        # Ids increase with arrival order, so a range filter lets Parquet skip most of the stored ids.
        merged_ids = filter_to_range_of(
            store.read("merged_ids"), points, {"point_id": 0}
        )
        points = points.join(merged_ids, "point_id", "left_anti")
    points = materialize(points)
    if points.isEmpty():
        return
    new_moments = materialize(cluster_moments(points, "object_id"))
    existing_moments = store.read(
        "summaries",
        lambda df: df.join(
            broadcast_if_small(new_moments.select("object_id")),
            "object_id",
            "left_semi",
        ),
    )
    store.commit(
        {
            "summaries": merge_moments(existing_moments, new_moments, "object_id"),
            "merged_ids": points,
        }
    )
