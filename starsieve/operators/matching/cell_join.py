"""Tolerance join, implemented as an equi-join on cell keys with the exact match predicate as a residual condition."""

from collections.abc import Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.operators.matching.bands import (
    CELL_SPANS,
    MAX_CELL_SPAN,
    Band,
    Measures,
    Tolerances,
    as_bands,
    point_cell_key,
    mirror_bands,
    explode_probe_cells,
    within_tolerance,
)
from starsieve.operators.matching.crowded import CrowdedCells
from starsieve.operators.skew import GroupSummary
from starsieve.settings import BLOCK_ROWS, CELL_PAIRS, TASK_ROWS

# Approximate number of rows sampled from a cell that is right at the skew threshold.
_CELL_STATS_ROWS = 64

# Shuffling and sorting one exploded (probe, cell) row costs about as much as testing this many candidate pairs.
_PAIRS_PER_VISIT = 64


class CellJoin:
    """Join ``probes`` to ``points`` within per-axis tolerances.

    Each point is assigned to one cell and each probe is replicated to the few cells within its tolerance,
    so no pair is missed or duplicated. The cell ``span`` is chosen from sampled statistics: wide cells need
    less replication, and narrow ones produce fewer non-matching candidates. Cells with a bounded number of
    candidate pairs are joined directly, and skewed cells are split across tasks by :class:`CrowdedCells`.

    With ``points_visit``, the points are replicated instead. All matches of a probe are then co-located in its
    cell, so :meth:`summary` needs no second shuffle. This is faster unless points far outnumber probes.

    Axis values must be finite. Both inputs are read more than once, so materialize expensive ones.
    """

    def __init__(
        self,
        probes: DataFrame,
        points: DataFrame,
        tolerances: Tolerances,
        points_visit: bool = False,
    ):
        self.bands = as_bands(tolerances)
        self.points_visit = points_visit
        self.probe_columns = probes.columns
        replicated, single_cell = (points, probes) if points_visit else (probes, points)
        search_bands = mirror_bands(self.bands) if points_visit else self.bands
        cell_stats = self._census(replicated, single_cell, search_bands)
        self.span, n_rows, max_skewed_rows = _choose_cell_span(cell_stats)

        replicated = explode_probe_cells(replicated, search_bands, self.span)
        single_cell = single_cell.withColumns(
            {"_visit": F.lit(0), "_cell": point_cell_key(self.bands, self.span)}
        )
        self.probes, keyed_points = (
            (single_cell, replicated) if points_visit else (replicated, single_cell)
        )
        self.points = keyed_points.drop("_visit").withColumnsRenamed(
            {name: f"match_{name}" for name in points.columns}
        )
        self.crowded = None

        if max_skewed_rows is not None:
            skewed_cells = GroupSummary(
                cell_stats.filter(f"_span = {self.span} AND _crowded").select(
                    "_cell", "_n_rows"
                ),
                "_n_rows",
            )
            self.probes, skewed_probes = _split_skewed_rows(self.probes, skewed_cells)
            self.points, skewed_points = _split_skewed_rows(self.points, skewed_cells)
            self.crowded = CrowdedCells(
                skewed_probes.drop("_visit"), skewed_points, self.bands, max_skewed_rows
            )
        if points_visit:
            self.probes, self.points = self._dealt_by_cell(n_rows)

    def pairs(self) -> DataFrame:
        """Return one row per match: the probe's columns, followed by the point's columns prefixed with ``match_``."""
        pairs = self._direct_pairs(self.bands, "inner").drop("_cell")
        return pairs.unionByName(self.crowded.pairs()) if self.crowded else pairs

    def summary(
        self, measures: Measures, within: Tolerances | None = None
    ) -> DataFrame:
        """Return each probe with aggregates over its matches. Probe rows must be distinct.

        For unmatched probes, ``sum`` and ``bit_or`` are 0, and ``min`` and ``max`` are null. ``within``
        applies tolerances narrower than the join's own, reusing the same cells.
        """
        bands = as_bands(within or self.bands)
        if bands.keys() != self.bands.keys() or any(
            bands[axis].low < band.low or bands[axis].high > band.high
            for axis, band in self.bands.items()
        ):
            raise ValueError(
                "`within` must narrow the join's tolerances on the same axes."
            )
        partials = self._direct_pairs(bands, "left").selectExpr(
            "_cell",
            *self.probe_columns,
            *(f"match_{column} AS {name}" for name, (_, column) in measures.items()),
        )
        skewed_partials = (
            self.crowded.partial_summaries(measures, bands) if self.crowded else None
        )

        def aggregate_by_probe(df: DataFrame, *keys: str) -> DataFrame:
            return df.groupBy(*keys, *self.probe_columns).agg(
                *_merge_aggregates(measures)
            )

        if self.points_visit:
            direct_summary = aggregate_by_probe(partials, "_cell").drop("_cell")
            return (
                direct_summary.unionByName(aggregate_by_probe(skewed_partials))
                if self.crowded
                else direct_summary
            )
        return aggregate_by_probe(
            partials.drop("_cell").unionByName(skewed_partials)
            if self.crowded
            else partials
        )

    def summary_with_nearest(self, measures: Measures, id_column: str) -> DataFrame:
        """Return :meth:`summary` plus the ``separation`` and ``nearest_id`` of each probe's nearest match.

        Separation is the Chebyshev distance: the largest absolute difference on any axis. The lowest id breaks ties.
        """
        separation_sql = f"greatest(0D, {', '.join(f'abs({axis} - match_{axis})' for axis in self.bands)})"
        nearest_sql = f"struct({separation_sql} AS separation, bigint(match_{id_column}) AS nearest_id)"
        partials = self._direct_pairs(self.bands, "left").selectExpr(
            *self.probe_columns,
            *(f"match_{column} AS {name}" for name, (_, column) in measures.items()),
            f"IF(match_{id_column} IS NULL, NULL, {nearest_sql}) AS nearest",
        )
        if self.crowded:
            partials = partials.unionByName(
                self.crowded.partial_summaries(measures, self.bands),
                allowMissingColumns=True,
            ).unionByName(
                self.crowded.nearest_candidates(id_column), allowMissingColumns=True
            )
        return (
            partials.groupBy(*self.probe_columns)
            .agg(*_merge_aggregates(measures), F.min("nearest").alias("nearest"))
            .selectExpr("* EXCEPT (nearest)", "nearest.*")
        )

    def _dealt_by_cell(self, n_rows: int) -> tuple[DataFrame, DataFrame]:
        """Co-partition the non-skewed probes and points by cell for a shuffle hash join.

        Each task both joins and aggregates, so it gets half a shuffle partition, capped at about ``TASK_ROWS``
        to bound its hash table. A probe's cell key is derived from its axes, so it is recomputed, not shuffled.
        """
        n_shuffle_partitions = int(
            self.probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        target_tasks = min(
            2 * n_shuffle_partitions, n_rows // BLOCK_ROWS.of(self.probes)
        )
        min_tasks = n_rows // TASK_ROWS.of(self.probes) + 1
        n_tasks = max(
            target_tasks, min_tasks, 2
        )  # Spark would reshuffle a single partition
        cell_key = point_cell_key(self.bands, self.span)
        probes = self.probes.select(*self.probe_columns).repartition(n_tasks, cell_key)
        points = self.points.repartition(n_tasks, "_cell").hint("shuffle_hash")
        return probes.withColumns({"_visit": F.lit(0), "_cell": cell_key}), points

    def _census(
        self,
        replicated: DataFrame,
        single_cell: DataFrame,
        search_bands: Mapping[str, Band],
    ) -> DataFrame:
        """Estimate ``_n_rows``, ``_cost`` and the ``_crowded`` skew flag for each ``_span`` and ``_cell``.

        Sampling is safe: the estimates only choose the cell width and each cell's join strategy, never the result.
        """
        max_pairs = CELL_PAIRS.of(replicated)
        weight = max(isqrt(max_pairs) // _CELL_STATS_ROWS, 1)
        spans_sql = f"explode(array{CELL_SPANS}) AS _span"
        # Sample the two sides independently, or every sampled row in a self-join would match itself.
        replicated, single_cell = (
            df.sample(1 / weight, seed << 32).selectExpr(*self.bands, spans_sql)
            for seed, df in enumerate((replicated, single_cell))
        )
        exploded = explode_probe_cells(replicated, search_bands, "_span").selectExpr(
            "_span", "_cell", "1 AS is_visit"
        )
        single_cell = single_cell.select(
            "_span", point_cell_key(self.bands, "_span"), F.lit(0)
        )
        return (
            exploded.union(single_cell)
            .groupBy("_span", "_cell")
            .agg(
                F.expr(f"sum(is_visit) * {weight} AS n_visits"),
                F.expr(f"sum(1 - is_visit) * {weight} AS n_at_home"),
            )
            .selectExpr(
                "_span",
                "_cell",
                "n_visits + n_at_home AS _n_rows",
                f"double(n_visits) * ({_PAIRS_PER_VISIT} + least(n_at_home, {isqrt(max_pairs)})) AS _cost",
                f"double(greatest(n_visits, {weight})) * greatest(n_at_home, {weight}) > {max_pairs} AS _crowded",
            )
        )

    def _direct_pairs(self, tolerances: Tolerances, how: str) -> DataFrame:
        """Return the matches in non-skewed cells, by ``_cell``. A left join also keeps each probe's first replica."""
        points = self.points.withColumnRenamed("_cell", "_point_cell")
        condition = F.expr("_cell = _point_cell") & within_tolerance(
            "", "match_", tolerances
        )
        return (
            self.probes.join(points, condition, how)
            .filter("_point_cell IS NOT NULL OR _visit = 0")
            .drop("_visit", "_point_cell")
        )


def tolerance_join(
    left: DataFrame, right: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Return every matching pair of rows, with the right side's columns prefixed by ``match_``.

    The output has one row per pair. To count or aggregate matches, use
    :meth:`CellJoin.summary`, which avoids enumerating the pairs of a dense source.
    """
    return CellJoin(left, right, tolerances).pairs()


def near_any(points: DataFrame, probes: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Prefilter ``points`` to the cells in range of any probe, giving a cheap superset of all matches."""
    bands = as_bands(tolerances)
    cell_counts = GroupSummary(
        explode_probe_cells(probes, bands).groupBy("_cell").count(), "count"
    )
    keyed_points = points.withColumn("_cell", point_cell_key(bands))
    if not cell_counts.is_small:
        # The points are the side being shuffled, so each cell must be salted according to its point count.
        cell_counts = GroupSummary(
            keyed_points.groupBy("_cell")
            .count()
            .join(cell_counts.table, "_cell", "left_semi"),
            "count",
        )
    return cell_counts.attach(keyed_points, ["_cell"]).select(*points.columns)


def _choose_cell_span(cell_stats: DataFrame) -> tuple[int, int, int | None]:
    """Return the lowest-cost span, its total row count, and the row count of its largest skewed cell, if any."""
    max_skewed_expr = F.expr("max(_n_rows) FILTER (WHERE _crowded)")
    totals = (
        cell_stats.groupBy("_span")
        .agg(F.sum("_cost"), F.sum("_n_rows"), max_skewed_expr)
        .collect()
    )
    cheapest = min(
        totals, key=lambda row: (row[1], -row[0]), default=(MAX_CELL_SPAN, 0, 0, None)
    )
    span, _, n_rows, max_skewed_rows = cheapest
    return span, n_rows, max_skewed_rows


def _split_skewed_rows(
    df: DataFrame, skewed_cells: GroupSummary
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` by cell into its non-skewed rows and its skewed rows."""
    joined = skewed_cells.attach(df, ["_cell"], "left")
    return joined.filter("_n_rows IS NULL").drop("_n_rows"), joined.filter(
        "_n_rows IS NOT NULL"
    ).drop("_n_rows")


def _merge_aggregates(measures: Measures) -> Sequence[Column]:
    return [
        F.expr(
            f"{agg_func}({name})"
            if agg_func in ("min", "max")
            else f"coalesce({agg_func}({name}), 0)"
        ).alias(name)
        for name, (agg_func, _) in measures.items()
    ]
