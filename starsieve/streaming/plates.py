"""Streaming jobs for plate readings, which arrive in strips and may be out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsieve.operators.grids.stencil import (
    CELL_KEYS,
    CELL_SCHEMA,
    GRID_KEYS,
    IS_KNOWN,
)
from starsieve.operators.grids.summaries import (
    CONVERGENCE_TOLERANCE,
    grid_sizes,
    get_latest_readings,
    summarize_convergence,
    snapshot_changes,
    snapshot_pairs,
)
from starsieve.operators.skew import broadcast_if_small
from starsieve.sources.store import Store, Table
from starsieve.streaming.sink import commit_batches
from starsieve.workspace import materialize

# Stored cells are clustered by plate, snapshot and 16-row band. Keys of distant cells may collide.
_ROW_BAND_SQL = "shiftright(r, 4)"
_STRIP_KEY_SQL = "shiftleft(plate_id, 32) ^ shiftleft(snapshot_no & 65535, 16) ^ (band & 65535) AS strip"

_LATEST_TABLES = {
    "cells": Table(
        "plate_id long, r long, c long, snapshot_no long, temperature double",
        ["plate_id", "r", "c"],
    )
}
_CONVERGENCE_TABLES = {
    "known_cells": Table(
        f"{CELL_SCHEMA}, temperature double, strip long", cluster_by="strip"
    ),
    "grids": Table(
        "plate_id long, snapshot_no long, n_rows long, max_change double",
        GRID_KEYS,
        cluster_by="plate_id",
    ),
    "plates": Table(
        "plate_id long, n_snapshots long, settled_no long, last_change double",
        ["plate_id"],
    ),
}


def latest_readings_store(spark: SparkSession, output: str) -> Store:
    """Return the output store of :func:`track_latest_readings`, with the table ``cells``."""
    return Store(spark, output, _LATEST_TABLES)


def track_latest_readings(
    cells: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest known temperature for each position. Stale or missing readings never overwrite it."""
    store = latest_readings_store(cells.sparkSession, output)
    return commit_batches(
        get_latest_readings(cells),
        store,
        lambda batch_df: {"cells": batch_df},
        every,
        output_mode="update",
    )


def convergence_store(spark: SparkSession, output: str) -> Store:
    """Return the output store of :func:`track_settling`, with the tables ``plates``, ``grids`` and ``known_cells``."""
    return Store(spark, output, _CONVERGENCE_TABLES)


def track_settling(
    cells: DataFrame,
    output: str,
    tol: float = CONVERGENCE_TOLERANCE,
    every: str | None = None,
) -> StreamingQuery:
    """Track the first snapshot at which each plate converged, meaning its maximum change was at most ``tol``.

    A late strip can increase a snapshot's maximum change, and a late snapshot can fall between two that were
    already compared. In both cases, every new difference involves a cell from the current batch. Each batch
    therefore reads only the matching rows of the adjacent snapshots, regardless of plate size or history length.
    """
    store = convergence_store(cells.sparkSession, output)

    def compute_updates(batch_df: DataFrame) -> dict[str, DataFrame]:
        batch_grids = materialize(grid_sizes(batch_df))
        plate_ids = batch_grids.select("plate_id").distinct()
        stored_grids = store.read(
            "grids",
            lambda df: df.join(broadcast_if_small(plate_ids), "plate_id", "semi"),
            plate_ids,
        )
        grids = materialize(
            batch_grids.unionByName(stored_grids, allowMissingColumns=True)
            .groupBy(*GRID_KEYS)
            .agg(
                F.expr("sum(n_rows) AS n_rows"),
                F.expr("max(max_change) AS stored_change"),
                F.expr("bool_or(version IS NULL) AS is_touched"),
                F.expr("bool_and(version IS NULL) AS is_new"),
            )
            .selectExpr(
                "*",
                "lag(is_new) OVER (PARTITION BY plate_id ORDER BY snapshot_no) AS follows_new",
            )
        )
        pairs = snapshot_pairs(grids, only="is_touched")
        known_cells = with_strip_key(
            batch_df.filter(IS_KNOWN).select(*CELL_KEYS, "temperature")
        )
        changes = snapshot_changes(
            known_cells.unionByName(
                read_paired_snapshot_cells(store, known_cells, pairs).drop("version")
            ),
            pairs,
        )
        grids = materialize(
            grids.join(changes, list(GRID_KEYS), "left").selectExpr(
                *GRID_KEYS,
                "n_rows",
                "greatest(IF(follows_new, NULL, stored_change), max_change) AS max_change",
            )
        )
        return {
            "known_cells": known_cells,
            "grids": grids,
            "plates": summarize_convergence(grids, tol),
        }

    return commit_batches(cells, store, compute_updates, every)


def with_strip_key(cells: DataFrame) -> DataFrame:
    """Add the ``strip`` column, the clustering key for stored cells."""
    return cells.withColumn("band", F.expr(_ROW_BAND_SQL)).selectExpr(
        *cells.columns, _STRIP_KEY_SQL
    )


def read_paired_snapshot_cells(
    store: Store, cells: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Read the stored cells in the same row bands as ``cells``, from the other snapshot of each pair in ``pairs``."""
    both_directions_sql = "array((snapshot_no AS own, previous_no AS other), (previous_no AS own, snapshot_no AS other))"
    symmetric_pairs = pairs.selectExpr(
        "plate_id", f"inline({both_directions_sql}) AS (snapshot_no, other_no)"
    )
    bands = (
        cells.selectExpr(*GRID_KEYS, f"{_ROW_BAND_SQL} AS band")
        .distinct()
        .join(symmetric_pairs, list(GRID_KEYS))
    )
    return store.read(
        "known_cells",
        touching=bands.withColumn("snapshot_no", F.col("other_no")).selectExpr(
            _STRIP_KEY_SQL
        ),
    )
