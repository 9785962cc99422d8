"""Band joins for skewed cells that are too large to join directly, such as those of a bright source.

The probes of such a cell are split into spatially compact *blocks* and its points into *tiles*, each
of bounded size. Comparing bounding boxes resolves most (block, tile) pairs: either no rows match and the
pair is pruned, or all rows match and the tile's precomputed aggregates are used. Only pairs that cross
a band boundary need row-level comparison, and each of those is an independent, bounded unit of work.

Aggregating a pair takes O(n log^2 n), so for aggregation the chunk size grows with the cell, up to the per-task
row limit. The number of pairs then stays constant, and a source of m rows costs about O(m log^2 m) in total.
"""

from collections.abc import Callable, Mapping
from copy import copy
from functools import cached_property
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsieve.functions.numeric import double_sql, z_order_sql
from starsieve.operators.arrays import to_matrix
from starsieve.operators.matching.bands import (
    MAX_CELL_SPAN,
    Band,
    Measures,
    all_match,
    may_match,
    within_tolerance,
)
from starsieve.operators.matching.box_tree import BoxTree
from starsieve.operators.matching.range_sweep import summarize_matches
from starsieve.settings import BLOCK_ROWS, CELL_PAIRS, TASK_ROWS
from starsieve.workspace import materialize

# Column prefixes for the lower and upper corners of each kind of bounding box.
_PROBE, _POINT = ("", ""), ("match_", "match_")
_BLOCK = ("_block_low_", "_block_high_")
_TILE = ("_tile_low_", "_tile_high_")

_BLOCK_TILE_KEYS = ["_cell", "_block", "_tile"]

# Target number of blocks, and of tiles, per cell when aggregating. More are used if they would not fit in a task.
_CHUNKS_PER_SIDE = 3


class CrowdedCells:
    """Match the probes and points of skewed cells. Both inputs must have a ``_cell`` column.

    Point columns are prefixed with ``match_``. ``max_cell_rows`` is the row count of the largest cell.
    """

    def __init__(
        self,
        probes: DataFrame,
        points: DataFrame,
        bands: Mapping[str, Band],
        max_cell_rows: int,
    ):
        self.bands = bands
        self.probe_columns = probes.drop("_cell").columns
        block_rows = BLOCK_ROWS.of(probes)
        self.probes = _chunk_by_z_order(probes, "", bands, block_rows, "_block")
        self.points = _chunk_by_z_order(points, "match_", bands, block_rows, "_tile")
        self.n_salts = (
            max_cell_rows // block_rows // max(isqrt(CELL_PAIRS.of(probes)), 1) + 1
        )
        self.has_many_pieces = max_cell_rows > 2 * _CHUNKS_PER_SIDE * block_rows

    def pairs(self) -> DataFrame:
        """Return all matching (probe, point) pairs. A fixed partition count keeps the large output distributed."""
        probes, points = self._rows_of(self._links({}, self.bands), self.bands)
        n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return (
            probes.repartition(n_partitions, *_BLOCK_TILE_KEYS)
            .join(points.hint("merge"), _BLOCK_TILE_KEYS)
            .where(within_tolerance("", "match_", self.bands))
            .drop(*_BLOCK_TILE_KEYS)
        )

    def partial_summaries(
        self, measures: Measures, bands: Mapping[str, Band]
    ) -> DataFrame:
        """Return one or more rows of partial aggregates per probe, which merge to the result over all its matches."""
        return (self._grown if self.has_many_pieces else self)._summarize(
            measures, bands
        )

    @cached_property
    def _grown(self) -> "CrowdedCells":
        coalesced = copy(self)
        coalesced.probes, coalesced.points = coalesce_chunks(
            self.probes, "_block"
        ), coalesce_chunks(self.points, "_tile")
        return coalesced

    def _summarize(self, measures: Measures, bands: Mapping[str, Band]) -> DataFrame:
        chunk_pairs = self._links(measures, bands)
        is_full_match = all_match(_BLOCK, _TILE, bands)
        block_aggs = (
            chunk_pairs.where(is_full_match)
            .groupBy("_cell", "_block")
            .agg(
                *(
                    F.expr(f"{agg_func}({name}) AS {name}")
                    for name, (agg_func, _) in measures.items()
                )
            )
        )
        full_match_aggs = self.probes.join(
            block_aggs, ["_cell", "_block"], "left"
        ).drop("_cell", "_block")

        def aggregate_matches(probes: pa.Table, points: pa.Table) -> pa.Table:
            inputs = [
                (agg_func, points[f"match_{column}"].combine_chunks())
                for agg_func, column in measures.values()
            ]
            coords = _coordinate_matrix(probes, "", bands), _coordinate_matrix(
                points, "match_", bands
            )
            results = summarize_matches(*coords, list(bands.values()), inputs)
            return pa.table(
                [*probes.columns, *results], [*probes.column_names, *measures]
            )

        boundary_aggs = self._search(
            chunk_pairs.where(~is_full_match),
            bands,
            aggregate_matches,
            full_match_aggs.schema,
        )
        return full_match_aggs.unionByName(boundary_aggs)

    def nearest_candidates(self, id_column: str) -> DataFrame:
        """Return probe rows with a candidate ``nearest`` struct. The minimum per probe is its nearest match."""
        bands = self.bands
        # The far corner of any fully matching tile bounds the nearest-neighbour distance for every probe in the block.
        upper_bound = F.min(
            F.when(
                all_match(_BLOCK, _TILE, bands),
                _box_gap(_BLOCK[::-1], _TILE[::-1], bands),
            )
        )
        chunk_pairs = (
            self._links({}, bands)
            .withColumn(
                "_reach", upper_bound.over(Window.partitionBy("_cell", "_block"))
            )
            .where(
                F.col("_reach").isNull()
                | (_box_gap(_BLOCK, _TILE, bands) <= F.col("_reach"))
            )
        )

        def find_nearest(probes: pa.Table, points: pa.Table) -> pa.Table:
            tree = BoxTree(
                _coordinate_matrix(points, "match_", bands), list(bands.values())
            )
            ids = points[f"match_{id_column}"].cast(pa.int64()).to_numpy()
            probe_idx, separation, match_id = tree.nearest(
                _coordinate_matrix(probes, "", bands), ids
            )
            nearest = pa.StructArray.from_arrays(
                [separation, match_id], ["separation", "nearest_id"]
            )
            return probes.take(probe_idx).append_column("nearest", nearest)

        schema = self.probes.selectExpr(
            *self.probe_columns,
            "CAST(NULL AS struct<separation: double, nearest_id: long>) AS nearest",
        ).schema
        return self._search(chunk_pairs, bands, find_nearest, schema)

    def _links(self, measures: Measures, bands: Mapping[str, Band]) -> DataFrame:
        """Return the (block, tile) pairs that may contain a match, with both bounding boxes and the tile aggregates."""
        blocks = self.probes.groupBy("_cell", "_block").agg(
            *_box_aggregates("", _BLOCK, bands)
        )
        tiles = self.points.groupBy("_cell", "_tile").agg(
            *_box_aggregates("match_", _TILE, bands),
            *(
                F.expr(f"{agg_func}(match_{column}) AS {name}")
                for name, (agg_func, column) in measures.items()
            ),
        )
        blocks = blocks.selectExpr("*", f"pmod(hash(_block), {self.n_salts}) AS _salt")
        tiles = tiles.selectExpr(
            "*", f"explode(sequence(0, {self.n_salts - 1})) AS _salt"
        )
        return materialize(
            blocks.join(tiles, ["_cell", "_salt"]).where(
                may_match(_BLOCK, _TILE, bands)
            )
        )

    def _rows_of(
        self, chunk_pairs: DataFrame, bands: Mapping[str, Band]
    ) -> tuple[DataFrame, DataFrame]:
        """For each pair, return the probes that may match its tile and the points that may match its block."""
        probes = self.probes.join(chunk_pairs, ["_cell", "_block"]).where(
            may_match(_PROBE, _TILE, bands)
        )
        points = self.points.join(chunk_pairs, ["_cell", "_tile"]).where(
            may_match(_BLOCK, _POINT, bands)
        )
        return (
            probes.selectExpr(*self.probes.columns, "_tile AS _tile"),
            points.selectExpr(*self.points.columns, "_block AS _block"),
        )

    def _search(
        self,
        chunk_pairs: DataFrame,
        bands: Mapping[str, Band],
        search_fn: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Apply ``search_fn`` to the cogrouped probes and points of each (block, tile) pair."""
        empty_table = to_arrow_schema(schema).empty_table()

        def search_pair(probes: pa.Table, points: pa.Table) -> pa.Table:
            if not probes.num_rows or not points.num_rows:
                return empty_table
            return search_fn(probes.drop_columns(_BLOCK_TILE_KEYS), points)

        probes, points = self._rows_of(chunk_pairs, bands)
        return (
            probes.groupBy(*_BLOCK_TILE_KEYS)
            .cogroup(points.groupBy(*_BLOCK_TILE_KEYS))
            .applyInArrow(search_pair, schema)
        )


def _chunk_by_z_order(
    df: DataFrame,
    prefix: str,
    bands: Mapping[str, Band],
    chunk_size: int,
    chunk_col: str,
) -> DataFrame:
    """Range-partition and sort by cell and Z-order, then assign IDs to chunks of at most ``chunk_size`` rows."""
    bits = min(62 // len(bands), 16)
    quantized_coords = {
        f"_step{i}": F.expr(
            f"floor({prefix}{axis} / {double_sql(MAX_CELL_SPAN * band.width / 2 ** (bits - 1))})"
        )
        for i, (axis, band) in enumerate(bands.items())
    }
    z_order_expr = z_order_sql(list(quantized_coords), bits)
    sort_cols = ["_cell", "_curve", "_tie"]
    return materialize(
        df.withColumns(quantized_coords)
        .select(
            *df.columns,
            F.expr(z_order_expr).alias("_curve"),
            F.xxhash64(*df.columns).alias("_tie"),
        )
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .selectExpr(
            *df.columns,
            f"monotonically_increasing_id() DIV {chunk_size} AS {chunk_col}",
        )
    )


def coalesce_chunks(df: DataFrame, chunk_col: str) -> DataFrame:
    """Merge each cell's consecutive chunks, identified by ``chunk_col``, into a few of roughly equal size.

    Merging uses row counts, so the result does not depend on how many partitions produced the chunks. A merged
    chunk exceeds half the per-task row limit by at most one input chunk.
    """
    cell_window = Window.partitionBy("_cell")
    target_size = F.least(
        F.ceil(F.sum("count").over(cell_window) / _CHUNKS_PER_SIDE),
        F.lit(max(TASK_ROWS.of(df) // 2, 1)),
    )
    row_offset = F.sum("count").over(cell_window.orderBy(chunk_col)) - F.col("count")
    chunk_map = (
        df.groupBy("_cell", chunk_col)
        .count()
        .select("_cell", chunk_col, F.floor(row_offset / target_size).alias("_joined"))
    )
    return materialize(
        df.join(chunk_map, ["_cell", chunk_col])
        .withColumn(chunk_col, F.col("_joined"))
        .select(*df.columns)
    )


def _coordinate_matrix(
    table: pa.Table, prefix: str, bands: Mapping[str, Band]
) -> np.ndarray:
    return to_matrix(table[f"{prefix}{axis}"].combine_chunks() for axis in bands)


def _box_aggregates(
    prefix: str, box: tuple[str, str], bands: Mapping[str, Band]
) -> list[Column]:
    return [
        F.expr(f"{agg_func}({prefix}{axis}) AS {corner_prefix}{axis}")
        for axis in bands
        for agg_func, corner_prefix in zip(("min", "max"), box)
    ]


def _box_gap(
    left: tuple[str, str], right: tuple[str, str], bands: Mapping[str, Band]
) -> Column:
    """Return the largest per-axis gap between two bounding boxes, or the largest span if their corners are swapped."""
    gaps = (
        f"{a[0]}{axis} - {b[1]}{axis}"
        for axis in bands
        for a, b in ((left, right), (right, left))
    )
    return F.expr(f"greatest({', '.join(gaps)})")
