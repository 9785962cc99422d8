"""Isotherm (temperature contour) extraction using marching squares.

Each tile traces its own squares and merges their segments into local components. Only endpoints on tile
boundaries enter the global graph that merges those components, so a contour may span a plate of any size.

A grid *edge* runs from the cell ``r``, ``c`` to the next cell ``along`` the axis ``c`` or ``r``. An isotherm is
identified by the first edge that it crosses, sorted by ``r``, ``c`` and ``along``.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.operators.components import union_find_roots, label_by_min_node
from starsieve.operators.grids.stencil import CELL_KEYS, GRID_KEYS, IS_KNOWN
from starsieve.operators.grids.tiles import TileBatch, pack_tiles
from starsieve.workspace import store

DEFAULT_LEVELS = tuple(range(10, 100, 10))
ISOTHERM_KEYS = (*GRID_KEYS, "level", "r", "c", "along")

_EDGE_TYPE = "struct<r: long, c: long, is_down: long>"
_SEGMENT_SCHEMA = (
    f"plate_id long, snapshot_no long, level double, piece {_EDGE_TYPE}, from_seam {_EDGE_TYPE}, to_seam {_EDGE_TYPE}, "
    "from_r double, from_c double, to_r double, to_c double, length double, n_loose_ends long"
)


def isotherm_segments(
    cells: DataFrame, levels: Sequence[float] = DEFAULT_LEVELS
) -> DataFrame:
    """Return one row per segment with its isotherm key, endpoints in cell units, ``length`` and ``n_loose_ends``.

    Only squares of four known cells are traced. A corner is hot if its value is at least the level, and each run of
    hot corners produces one segment, so a saddle square has two. An endpoint is loose if the adjacent square is not
    traced. Segments are oriented consistently relative to the hot side, so each one ends where the next one starts.
    """
    # A two-cell halo lets a tile determine whether the squares adjacent to its own are traced.
    tiles = pack_tiles(
        cells.filter(IS_KNOWN).selectExpr(*CELL_KEYS, "temperature AS value"),
        ["value"],
        halo=2,
    )
    segments = store(
        tiles.mapInArrow(
            partial(_trace_segments, sorted(set(map(float, levels)))), _SEGMENT_SCHEMA
        )
    )
    crossings = segments.selectExpr(
        "*", "explode(array(from_seam, to_seam)) AS seam"
    ).filter("seam IS NOT NULL")
    first_edges = label_by_min_node(
        crossings.selectExpr(f"{_node_sql('piece')} AS a", f"{_node_sql('seam')} AS b")
    )
    return (
        segments.selectExpr("*", f"{_node_sql('piece')} AS node")
        .join(first_edges, "node", "left")
        .withColumn("first", F.coalesce("lowest", "node"))
        .selectExpr(
            *GRID_KEYS,
            "level",
            "first.r",
            "first.c",
            "IF(first.is_down = 1, 'r', 'c') AS along",
            *segments.columns[segments.columns.index("from_r") :],
        )
    )


def summarize_isotherms(segments: DataFrame) -> DataFrame:
    """Aggregate segments into one row per isotherm, with ``n_segments``, ``line_length`` and ``is_closed``."""
    return segments.groupBy(*ISOTHERM_KEYS).agg(
        F.expr("count(*) AS n_segments"),
        F.expr("sum(length) AS line_length"),
        F.expr("max(n_loose_ends) = 0 AS is_closed"),
    )


def _node_sql(edge_col: str) -> str:
    return f"struct({', '.join(GRID_KEYS)}, level, {edge_col}.r, {edge_col}.c, {edge_col}.is_down)"


def _trace_segments(
    levels: list[float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(_MarchingSquares(TileBatch(batch)).segments, levels)


class _MarchingSquares:
    """Marching squares over the traced squares whose top-left cell is owned by the tile.

    An edge is encoded as twice the index of its start cell, plus 1 if it is vertical.
    """

    def __init__(self, tiles: TileBatch):
        self.tiles = tiles
        self.values = tiles.field("value")
        self.is_own = tiles.field("is_own")
        below, above, right, left = tiles.neighbors()
        self.is_traced = np.append(
            (below >= 0) & (right >= 0) & (right[below] >= 0), False
        )
        self.side_ends = np.column_stack([right, below]).ravel()
        top_left = np.flatnonzero(self.is_traced[:-1] & self.is_own)
        # Corners, edges and adjacent squares are all ordered clockwise, and edge i follows corner i.
        self.corners = np.column_stack(
            [top_left, right[top_left], right[below[top_left]], below[top_left]]
        )
        self.sides = np.column_stack(
            [
                2 * top_left,
                2 * right[top_left] + 1,
                2 * below[top_left],
                2 * top_left + 1,
            ]
        )
        self.beyond = np.column_stack(
            [above[top_left], right[top_left], below[top_left], left[top_left]]
        )

    def segments(self, level: float) -> pa.RecordBatch:
        is_hot = (self.values >= level)[self.corners]
        square, entry_edge = np.nonzero(~is_hot & np.roll(is_hot, -1, axis=1))
        second_hot, third_hot = (
            is_hot[square, (entry_edge + step) % 4] for step in (2, 3)
        )
        local_edges = np.array(
            [entry_edge, (entry_edge + 1 + second_hot + (second_hot & third_hot)) % 4]
        )
        edges = self.sides[square, local_edges]
        adjacent_squares = self.beyond[square, local_edges]

        cell, is_down = np.divmod(edges, 2)
        fraction = (level - self.values[cell]) / (
            self.values[self.side_ends[edges]] - self.values[cell]
        )
        cell_coords = np.array([self.tiles.field(axis)[cell] for axis in "rc"])
        offsets = fraction * [is_down, 1 - is_down]
        (from_r, to_r), (from_c, to_c) = cell_coords + offsets

        crossed_edges, codes = np.unique(edges, return_inverse=True)
        is_connected = self.is_traced[adjacent_squares]
        on_tile_boundary = is_connected & ~self.is_own[adjacent_squares]
        grid_keys = self.tiles.batch.select(GRID_KEYS).take(self.tiles.owner[cell[0]])
        columns = {
            "level": np.full(len(square), level),
            "piece": self._named(
                crossed_edges[union_find_roots(len(crossed_edges), *codes)[codes[0]]]
            ),
            "from_seam": self._named(edges[0], null=~on_tile_boundary[0]),
            "to_seam": self._named(edges[1], null=~on_tile_boundary[1]),
            "from_r": from_r,
            "from_c": from_c,
            "to_r": to_r,
            "to_c": to_c,
            "length": np.hypot(
                *(np.diff(cell_coords, axis=1) + np.diff(offsets, axis=1))[:, 0]
            ),
            "n_loose_ends": 2 - is_connected.sum(axis=0),
        }
        return pa.record_batch(dict(zip(GRID_KEYS, grid_keys.columns)) | columns)

    def _named(
        self, edges: np.ndarray, null: np.ndarray | None = None
    ) -> pa.StructArray:
        fields = [
            self.tiles.field("r")[edges // 2],
            self.tiles.field("c")[edges // 2],
            edges % 2,
        ]
        return pa.StructArray.from_arrays(
            fields, ["r", "c", "is_down"], mask=None if null is None else pa.array(null)
        )
