"""Partition grids into tiles with a halo, so that multiple sweeps need only one shuffle.

Each sweep propagates values by one cell. A tile with a halo ``n`` cells wide can therefore run
``n`` sweeps independently and still produce exact results for the cells it owns.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import floor_div_sql
from starsieve.operators.arrays import list_parent_indices
from starsieve.operators.grids.stencil import CELL_KEYS, GRID_KEYS, NEIGHBOR_OFFSETS
from starsieve.settings import TILE_SIZE


def max_halo_width(cells: DataFrame) -> int:
    """Return the most sweeps worth running per shuffle: a quarter of the tile size, for 2.25x replication."""
    return max(TILE_SIZE.of(cells) // 4, 1)


def replicate_to_tiles(cells: DataFrame, halo: int, scale: int = 1) -> DataFrame:
    """Replicate each cell to every tile (``tile_r``, ``tile_c``) that owns it (``is_own``) or has it in its halo.

    Each row represents a ``scale`` x ``scale`` block of cells, and is replicated to every tile that needs any of them.
    """
    tile_size = TILE_SIZE.of(cells)

    # Tiles start one halo width before position 0, so a small grid fits in one tile and is not replicated.
    def tile_index_sql(axis: str, offset: int) -> str:
        return floor_div_sql(f"{axis} * {scale} + {halo + offset}", tile_size)

    for axis in "rc":
        tile_range_sql = f"sequence({tile_index_sql(axis, -halo)}, {tile_index_sql(axis, halo + scale - 1)})"
        cells = cells.selectExpr("*", f"explode({tile_range_sql}) AS tile_{axis}")
    return cells.selectExpr(
        "*",
        f"tile_r = {tile_index_sql('r', 0)} AND tile_c = {tile_index_sql('c', 0)} AS is_own",
    )


def pack_tiles(cells: DataFrame, fields: Sequence[str], halo: int) -> DataFrame:
    """Return one row per grid and tile, with a bounded ``cells`` array of ``r``, ``c``, ``is_own`` and ``fields``."""
    return (
        replicate_to_tiles(
            cells.selectExpr(
                *(f"bigint({name}) AS {name}" for name in CELL_KEYS), *fields
            ),
            halo,
        )
        .groupBy(*GRID_KEYS, "tile_r", "tile_c")
        .agg(
            F.expr(f"collect_set(struct(r, c, is_own, {', '.join(fields)})) AS cells"),
            F.expr("bool_or(is_own) AS has_own"),
        )
        .filter("has_own")
        .select(*GRID_KEYS, "cells")
    )


class TileBatch:
    """The cells of a batch of packed rows, such as tiles, flattened for vectorized sweeps.

    ``owner`` holds the index of each cell's parent row in the batch. Cells are in row-major order within
    a parent row, and cells with different parents are never neighbours.
    """

    def __init__(self, batch: pa.RecordBatch):
        self.batch = batch
        self.owner = list_parent_indices(batch["cells"])
        cells = batch["cells"].flatten()
        self.cells = cells.take(
            np.lexsort((cells.field("c"), cells.field("r"), self.owner))
        )

    def field(self, name: str) -> np.ndarray:
        return self.cells.field(name).to_numpy(zero_copy_only=False)

    def neighbors(self) -> np.ndarray:
        """Return the index of every cell's neighbour in each of the four directions, or -1 if it is absent.

        Index -1 reads the last element, so value arrays must be padded with a trailing 0.
        """
        r, c = self.field("r"), self.field("c")
        indices = np.full((len(NEIGHBOR_OFFSETS), len(r)), -1)
        col_major = np.lexsort((c, self.owner))
        row_major = np.arange(len(r))
        for (forward, backward), order, major, minor in (
            (indices[:2], col_major, c, r),
            (indices[2:], row_major, r, c),
        ):
            adjacent = (
                (np.diff(minor[order]) == 1)
                & (np.diff(major[order]) == 0)
                & (np.diff(self.owner[order]) == 0)
            )
            first = order[:-1][adjacent]
            second = order[1:][adjacent]
            forward[first], backward[second] = second, first
        return indices

    def rows(
        self, selection: np.ndarray, columns: dict[str, np.ndarray]
    ) -> pa.RecordBatch:
        """Return one row per selected cell, with its parent row's other columns, ``r``, ``c`` and ``columns``."""
        parents = self.batch.drop_columns("cells").take(self.owner[selection])
        cell_columns = {"r": self.field("r"), "c": self.field("c")} | columns
        return pa.record_batch(
            dict(zip(parents.column_names, parents.columns))
            | {name: values[selection] for name, values in cell_columns.items()}
        )


def neighbor_sum(values: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
    """Sum each cell's neighbour values in a fixed order."""
    total = values.take(neighbors[0], axis=0)
    for indices in neighbors[1:]:
        total += values.take(indices, axis=0)
    return total
