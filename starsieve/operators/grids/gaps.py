"""Gap detection. A gap is a connected component of missing cells."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import finite_sql
from starsieve.operators.components import connected_components, union_find_roots
from starsieve.operators.grids.stencil import (
    CELL_KEYS,
    CELL_SCHEMA,
    GRID_KEYS,
    NEIGHBOR_OFFSETS,
    VALUE_OR_NAN,
)
from starsieve.operators.grids.tiles import TileBatch, pack_tiles
from starsieve.workspace import materialize

_LOCAL_COMPONENT_SCHEMA = ", ".join(
    [
        CELL_SCHEMA,
        *(f"{side} double" for side in NEIGHBOR_OFFSETS),
        "piece_r long, piece_c long, on_seam boolean",
    ]
)


def label_gaps(cells: DataFrame) -> DataFrame:
    """Return the missing cells with their neighbours' values and a ``gap`` label identifying their gap.

    Components are first labelled locally within each tile. Only cells on tile boundaries enter the
    global graph that merges those local components.
    """
    tiles = pack_tiles(cells.selectExpr(*CELL_KEYS, VALUE_OR_NAN), ["value"], halo=1)
    missing = materialize(
        tiles.mapInArrow(_label_local_components, _LOCAL_COMPONENT_SCHEMA)
    )
    local_root = _node_sql("piece_r", "piece_c")
    below = _node_sql("r + 1", "c")
    to_right = _node_sql("r", "c + 1")
    targets = f"array({_node_sql('r', 'c')}, IF(isnan(below), {below}, NULL), IF(isnan(to_right), {to_right}, NULL))"
    edges = (
        missing.filter("on_seam")
        .selectExpr(f"{local_root} AS a", f"explode({targets}) AS b")
        .filter("b IS NOT NULL")
    )
    return (
        missing.selectExpr("*", f"{local_root} AS node")
        .join(connected_components(edges), "node", "left")
        .selectExpr(*CELL_KEYS, *NEIGHBOR_OFFSETS, "coalesce(component, node) AS gap")
    )


def summarize_gaps(cells: DataFrame) -> DataFrame:
    """Return one row per gap with its first cell, cell count, height, width and number of adjacent known cells."""
    cell_exprs = ["struct(r, c, false AS is_rim)"] + [
        f"IF({finite_sql(side)}, struct(r + ({dr}) AS r, c + ({dc}) AS c, true AS is_rim), NULL)"
        for side, (dr, dc) in NEIGHBOR_OFFSETS.items()
    ]
    interior_filter = "FILTER (WHERE NOT is_rim)"
    return (
        label_gaps(cells)
        .selectExpr(
            *GRID_KEYS,
            "gap.r AS gap_r",
            "gap.c AS gap_c",
            f"inline(array({', '.join(cell_exprs)}))",
        )
        .filter("is_rim IS NOT NULL")
        .distinct()
        .groupBy(*GRID_KEYS, "gap_r", "gap_c")
        .agg(
            F.expr(f"min(struct(r, c)) {interior_filter} AS first_cell"),
            F.expr(f"count(*) {interior_filter} AS n_cells"),
            F.expr(
                f"max(r) {interior_filter} - min(r) {interior_filter} + 1 AS height"
            ),
            F.expr(f"max(c) {interior_filter} - min(c) {interior_filter} + 1 AS width"),
            F.expr("count_if(is_rim) AS n_rim"),
        )
        .select(*GRID_KEYS, "first_cell.*", "n_cells", "height", "width", "n_rim")
    )


def _node_sql(r: str, c: str) -> str:
    return f"struct({', '.join(GRID_KEYS)}, {r} AS r, {c} AS c)"


def _label_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's missing cells, labelled with the root cell of their component within the tile."""
    for batch in batches:
        tiles = TileBatch(batch)
        values, is_own = tiles.field("value"), tiles.field("is_own")
        is_missing = np.isnan(values)
        neighbors = tiles.neighbors()
        has_edge = is_missing & is_missing[neighbors] & (neighbors >= 0)
        roots = union_find_roots(
            len(values), has_edge.nonzero()[1], neighbors[has_edge]
        )
        columns = {
            side: np.ma.array(values[index], mask=index < 0)
            for side, index in zip(NEIGHBOR_OFFSETS, neighbors)
        }
        columns |= {f"piece_{axis}": tiles.field(axis)[roots] for axis in "rc"}
        yield tiles.rows(
            is_missing & is_own,
            columns | {"on_seam": (has_edge & ~is_own[neighbors]).any(axis=0)},
        )
