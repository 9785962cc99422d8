"""Group detections into sources by finding the connected components of the match graph.

Space is partitioned into wide *tiles* that overlap by one tolerance, so any two matching signals share
a tile. Each task labels the components within its tiles, which resolves most sources. The partial
components (*pieces*) that extend into an overlap are then merged on the signals they share.

Tiles too large for one task are linked with joins. There the graph nodes are cliques, so a source has the
same few nodes whether it has ten signals or a billion. To find adjacent cliques without enumerating pairs,
cliques are coloured so that no two within range of one signal share a colour. The set of colours among
a signal's matches, stored as bitmasks, then identifies exactly the cliques it is linked to.
"""

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql, round_down_sql
from starsieve.operators.components import connected_components
from starsieve.operators.matching import CellJoin
from starsieve.operators.matching.bands import (
    Band,
    as_bands,
    point_cell_key,
    explode_probe_cells,
)
from starsieve.operators.signals.cliques import (
    NEIGHBOR_RADIUS,
    label_site_components,
    clique_side,
)
from starsieve.operators.signals.counts import TOLERANCES
from starsieve.operators.skew import GroupSummary, join_summary
from starsieve.settings import BLOCK_ROWS
from starsieve.workspace import materialize, scratch_folder, setting, store

# Tile width in tolerances, and the largest tile (in multiples of BLOCK_ROWS) that is linked within a single task.
_TILE_WIDTH_IN_TOLERANCES = 64
_TILE_BLOCKS = 4

# Parquet's default write buffer for one file. It is split across the files that a task has open concurrently.
_WRITE_BUFFER_BYTES = 128 << 20

_COLOURS_PER_AXIS = 2 * NEIGHBOR_RADIUS + 1
_MASK_BITS = 63


def link_sources(
    signals: DataFrame,
    tolerances: Mapping[str, float] = TOLERANCES,
    carry: Sequence[str] = (),
    flags: Mapping[str, Column] | None = None,
    stored: bool = False,
) -> DataFrame:
    """Return each ``signal_id`` with its ``source_id`` (the lowest id in its component) and ``source_size``.

    Columns in ``carry`` are passed through, which avoids a join back to the signals. ``flags`` maps new column names
    to non-null predicates on those columns. The result is stored partitioned by the flags, so filtering on one
    prunes partitions. Set ``stored`` if the signals are already stored, to skip the initial copy.
    """
    spark = signals.sparkSession
    flags = dict(flags or {})
    signals = signals.select(*dict.fromkeys(["signal_id", *tolerances, *carry]))
    signals = signals if stored else store(signals)
    scratch_dir = scratch_folder(spark, "pieces")
    partition_cols = ["_is_open", *flags]
    pieces = _write_partitioned(
        _label_tile_components(signals, tolerances).withColumns(flags),
        f"{scratch_dir}/_step=tiles",
        partition_cols,
    )
    merged = _joined(pieces.filter("_is_open")).withColumn("_is_open", F.lit(False))
    _write_partitioned(merged, f"{scratch_dir}/_step=seams", partition_cols)
    linked = (
        spark.read.schema(pieces.schema)
        .parquet(scratch_dir)
        .filter("_is_first AND NOT _is_open")
    )
    return linked.select("signal_id", "source_id", "source_size", *carry, *flags)


def source_drift(
    signals: DataFrame, tolerances: Mapping[str, float] = TOLERANCES
) -> DataFrame:
    """Return the size, frequency range, time range and drift rate of each source with more than one signal.

    ``drift_rate`` is the least-squares slope of frequency over time, or null with fewer than two distinct times.
    """
    signals = materialize(signals)
    return (
        signals.join(
            link_sources(signals, tolerances).filter("source_size > 1"), "signal_id"
        )
        .groupBy("source_id", "source_size")
        .agg(
            F.expr("min(frequency) AS lowest_frequency"),
            F.expr("max(frequency) AS highest_frequency"),
            F.expr("min(t) AS first_t"),
            F.expr("max(t) AS last_t"),
            F.expr("IF(min(t) < max(t), regr_slope(frequency, t), NULL) AS drift_rate"),
        )
    )


def _write_partitioned(df: DataFrame, path: str, flags: Sequence[str]) -> DataFrame:
    """Write ``df`` partitioned by boolean columns. Tasks keep one writer open per partition to avoid a sort."""
    spark = df.sparkSession
    n_partitions = 2 ** len(flags)
    with (
        setting(
            spark, "spark.sql.maxConcurrentOutputFileWriters", str(n_partitions + 1)
        ),
        setting(spark, "parquet.block.size", str(_WRITE_BUFFER_BYTES // n_partitions)),
    ):
        return store(df, path, flags)


def _label_tile_components(
    signals: DataFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    """Replicate each signal to its tiles and add the ``source_id`` and ``source_size`` of its component in each.

    ``_is_first`` marks one replica per signal. ``_is_open`` is true unless the component is known to be a whole source.
    """
    bands = as_bands(
        {axis: Band(-tolerance, 0.0) for axis, tolerance in tolerances.items()}
    )
    is_first = F.col("_visit") == 0
    is_own_tile = F.col("_cell") == point_cell_key(bands, _TILE_WIDTH_IN_TOLERANCES)
    replicas = explode_probe_cells(signals, bands, _TILE_WIDTH_IN_TOLERANCES)
    replicas = replicas.withColumns(
        {"_is_first": is_first, "_is_shared": ~(is_first & is_own_tile)}
    ).drop("_visit")

    tile_counts = replicas.groupBy("_cell").agg(F.expr("count(*) AS _n_rows"))
    oversized_tiles = GroupSummary(
        tile_counts.filter(f"_n_rows > {_TILE_BLOCKS * BLOCK_ROWS.of(signals)}"),
        "_n_rows",
    )
    if not oversized_tiles.n_rows:
        return _label_components_per_partition(replicas, tolerances)

    with_counts = oversized_tiles.attach(replicas, ["_cell"], "left")
    sparse_df, dense_df = (
        with_counts.filter(f"_n_rows IS {null_check}").drop("_n_rows")
        for null_check in ("NULL", "NOT NULL")
    )
    linked = _link_by_colouring(
        dense_df.select("signal_id", *tolerances).distinct(), tolerances
    )
    dense_df = (
        dense_df.drop("_cell")
        .join(linked, "signal_id")
        .withColumn("_is_open", F.lit(True))
    )
    return _label_components_per_partition(sparse_df, tolerances).unionByName(dense_df)


def _label_components_per_partition(
    replicas: DataFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    axes = list(tolerances)
    axis_tolerances = np.array(list(tolerances.values()), float)
    block_rows = BLOCK_ROWS.of(replicas)

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches, block_rows):
            labels = label_site_components(
                np.column_stack([np.asarray(batch[axis], float) for axis in axes]),
                axis_tolerances,
            )
            id_order = np.lexsort(
                pa.table({"id": batch["signal_id"]}).flatten().columns[::-1]
            )
            min_rank = np.full(len(batch), len(batch))
            np.minimum.at(min_rank, labels[id_order], np.arange(len(batch)))
            n_shared = np.bincount(
                labels, batch["_is_shared"].to_numpy(zero_copy_only=False)
            )
            yield (
                batch.drop_columns("_cell")
                .append_column(
                    "source_id", batch["signal_id"].take(id_order[min_rank[labels]])
                )
                .append_column("source_size", pa.array(np.bincount(labels)[labels]))
                .append_column("_is_open", pa.array(n_shared[labels] > 0))
            )

    template_df = replicas.selectExpr(
        "* EXCEPT (_cell)",
        "signal_id AS source_id",
        "1L AS source_size",
        "true AS _is_open",
    )
    return (
        replicas.repartition("_cell")
        .sortWithinPartitions("_cell")
        .mapInArrow(label_batches, template_df.schema.toNullable())
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by tile so that no tile is split across batches."""
    pending = []
    for batch in batches:
        pending.append(batch)
        if sum(map(len, pending)) >= block_rows:
            combined = pa.concat_batches(pending)
            tile_keys = combined["_cell"].to_numpy()
            if last_tile_start := tile_keys.searchsorted(tile_keys[-1]):
                yield combined.slice(0, last_tile_start)
            pending = [combined.slice(last_tile_start)]
    if pending:
        yield pa.concat_batches(pending)


def _joined(replicas: DataFrame) -> DataFrame:
    """Merge open components across tiles and return their ``_is_first`` rows with the final source id and size."""
    boundary_edges = (
        replicas.filter("_is_shared")
        .withColumn("_other", F.min("source_id").over(Window.partitionBy("signal_id")))
        .filter("source_id != _other")
        .selectExpr("struct(source_id) AS a", "struct(_other AS source_id) AS b")
        .distinct()
    )
    labels = connected_components(boundary_edges).selectExpr(
        "node.source_id AS _piece", "component.source_id AS component"
    )
    pieces = materialize(
        replicas.groupBy(F.expr("source_id AS _piece"))
        .agg(F.expr("count_if(_is_first) AS _piece_size"))
        .join(labels, "_piece", "left")
        .withColumn("component", F.coalesce("component", "_piece"))
    )
    sources = pieces.groupBy("component").agg(
        F.expr("min(_piece) AS source_id"),
        F.expr("sum(_piece_size) AS source_size"),
        F.expr("count(*) AS n_pieces"),
    )
    pieces = join_summary(pieces, sources, ["component"], "n_pieces").drop(
        "component", "n_pieces"
    )
    first_replicas = (
        replicas.filter("_is_first")
        .drop("source_size")
        .withColumnRenamed("source_id", "_piece")
    )
    return join_summary(first_replicas, pieces, ["_piece"], "_piece_size").select(
        *replicas.columns
    )


def _link_by_colouring(
    signals: DataFrame, tolerances: Mapping[str, float]
) -> DataFrame:
    """Link signals like :func:`link_sources`, using clique colouring to handle any signal density."""
    side_lengths = {
        axis: clique_side(tolerance) for axis, tolerance in tolerances.items()
    }
    mask_cols = [
        f"mask{i}"
        for i in range(ceil(_COLOURS_PER_AXIS ** len(side_lengths) / _MASK_BITS))
    ]
    with_clique = materialize(signals.select("signal_id", *side_lengths)).selectExpr(
        "*", f"{_clique_sql(side_lengths)} AS clique"
    )

    colour_masks = with_clique.selectExpr(
        *side_lengths, f"{_colour_sql(side_lengths)} AS colour"
    ).selectExpr(
        *side_lengths,
        *(
            f"IF(colour DIV {_MASK_BITS} = {i}, shiftleft(1L, colour % {_MASK_BITS}), 0L) AS {mask}"
            for i, mask in enumerate(mask_cols)
        ),
    )
    cliques = materialize(
        CellJoin(with_clique.drop("clique"), colour_masks, tolerances)
        .summary({mask: ("bit_or", mask) for mask in mask_cols})
        .groupBy(F.expr(f"{_clique_sql(side_lengths)} AS clique"))
        .agg(
            F.expr("count(*) AS clique_size"),
            F.expr("min(signal_id) AS lowest_id"),
            F.expr(
                f"array({', '.join(f'bit_or({mask})' for mask in mask_cols)}) AS masks"
            ),
            F.expr(
                f"{' + '.join(f'bit_count(bit_or({mask}))' for mask in mask_cols)} AS n_colours"
            ),
        )
    )

    labels = connected_components(_links(cliques, side_lengths)).withColumnRenamed(
        "node", "clique"
    )
    cliques = materialize(
        cliques.join(labels, "clique", "left").selectExpr(
            "clique",
            "clique_size",
            "lowest_id",
            "coalesce(component, clique) AS component",
        )
    )
    sources = cliques.groupBy("component").agg(
        F.expr("min(lowest_id) AS source_id"),
        F.expr("sum(clique_size) AS source_size"),
        F.expr("count(*) AS n_cliques"),
    )
    # An isolated clique is its own source, so only multi-clique components need to be joined back.
    cliques = join_summary(
        cliques, sources.filter("n_cliques > 1"), ["component"], "n_cliques", "left"
    ).selectExpr(
        "clique",
        "clique_size",
        "coalesce(source_id, lowest_id) AS source_id",
        "coalesce(source_size, clique_size) AS source_size",
    )
    return join_summary(
        with_clique,
        cliques.filter("source_size > 1"),
        ["clique"],
        "clique_size",
        "left",
    ).selectExpr(
        "signal_id",
        "coalesce(source_id, signal_id) AS source_id",
        "coalesce(source_size, 1) AS source_size",
    )


def _clique_sql(side_lengths: Mapping[str, float]) -> str:
    """Build the SQL expression for a signal's clique key: the lower corner of its clique."""
    corner_exprs = (
        f"{round_down_sql(axis, side_length)} AS {axis}"
        for axis, side_length in side_lengths.items()
    )
    return f"struct({', '.join(corner_exprs)})"


def _axis_colour_sql(axis: str, side_length: float) -> str:
    return f"int(pmod(clique.{axis}, {double_sql(_COLOURS_PER_AXIS * side_length)}) / {double_sql(side_length)})"


def _colour_sql(side_lengths: Mapping[str, float]) -> str:
    return " + ".join(
        f"{_axis_colour_sql(axis, side_length)} * {_COLOURS_PER_AXIS**i}"
        for i, (axis, side_length) in enumerate(side_lengths.items())
    )


def _links(cliques: DataFrame, side_lengths: Mapping[str, float]) -> DataFrame:
    """Build the edge list by decoding each colour in a clique's bitmasks to the only clique in range that has it."""
    corner_exprs = (
        f"clique.{axis} + {double_sql(side_length)} * (pmod(colour DIV {_COLOURS_PER_AXIS**i} "
        f"- {_axis_colour_sql(axis, side_length)} + {NEIGHBOR_RADIUS}, {_COLOURS_PER_AXIS}) - {NEIGHBOR_RADIUS}) AS {axis}"
        for i, (axis, side_length) in enumerate(side_lengths.items())
    )
    return (
        cliques.filter("n_colours > 1")
        .selectExpr(
            "clique",
            "masks",
            f"explode(sequence(0, {_COLOURS_PER_AXIS ** len(side_lengths) - 1})) AS colour",
        )
        .filter(
            f"bit_get(masks[int(colour DIV {_MASK_BITS})], colour % {_MASK_BITS}) = 1"
        )
        .selectExpr("clique AS a", f"struct({', '.join(corner_exprs)}) AS b")
        .filter("a < b")
    )
