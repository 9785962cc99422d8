"""Per-grid statistics: coverage, downsampled heat maps, and changes between consecutive snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql, finite_or_null, floor_div_sql
from starsieve.operators.grids.stencil import CELL_KEYS, GRID_KEYS, IS_KNOWN
from starsieve.operators.skew import GroupSummary

# A grid has converged once no cell changes by more than this.
CONVERGENCE_TOLERANCE = 0.01


def summarize_coverage(cells: DataFrame) -> DataFrame:
    """Return each grid's bounds and the counts of present, duplicate, missing and absent cells within them."""
    return (
        _deduplicate_cells(cells)
        .groupBy(*GRID_KEYS)
        .agg(
            *(
                F.expr(f"{agg_func}({axis}) AS {axis}_{agg_func}")
                for axis in "rc"
                for agg_func in ("min", "max")
            ),
            F.expr("count(*) AS n_cells"),
            F.expr("sum(n_copies - 1) AS n_repeats"),
            F.expr("count_if(temperature IS NULL) AS n_missing"),
        )
        .selectExpr(
            "*", "(r_max - r_min + 1) * (c_max - c_min + 1) - n_cells AS n_absent"
        )
    )


def heatmap_tiles(cells: DataFrame, tile_size: int = 8) -> DataFrame:
    """Downsample each grid to square tiles, with the mean, minimum and maximum of their known temperatures."""
    return (
        _deduplicate_cells(cells)
        .groupBy(
            *GRID_KEYS,
            *(
                F.expr(f"{floor_div_sql(axis, tile_size)} AS tile_{axis}")
                for axis in "rc"
            ),
        )
        .agg(
            F.expr("count(temperature) AS n_known"),
            F.expr("count_if(temperature IS NULL) AS n_missing"),
            *(
                F.expr(f"{agg_func}(temperature) AS {agg_func}_temperature")
                for agg_func in ("mean", "min", "max")
            ),
        )
    )


def grid_max_change(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return ``n_compared``, ``max_change`` and its position for each grid with cells known in both inputs.

    Ties are broken by the lowest ``r``, then ``c``.
    """
    known_before = before.filter(IS_KNOWN).selectExpr(
        *CELL_KEYS, "temperature AS earlier"
    )
    known_after = after.filter(IS_KNOWN).selectExpr(*CELL_KEYS, "temperature AS later")
    return (
        known_before.unionByName(known_after, allowMissingColumns=True)
        .groupBy(*CELL_KEYS)
        .agg(F.expr("abs(max(later) - max(earlier)) AS change"))
        .filter("change IS NOT NULL")
        .groupBy(*GRID_KEYS)
        .agg(
            F.expr("count(*) AS n_compared"),
            F.expr("min(struct(-change AS rank, r, c, change)) AS largest"),
        )
        .selectExpr(
            *GRID_KEYS,
            "n_compared",
            "largest.change AS max_change",
            "largest.r",
            "largest.c",
        )
    )


def grid_sizes(cells: DataFrame) -> DataFrame:
    """Return each grid's row count as ``n_rows``, including duplicates."""
    return cells.groupBy(*GRID_KEYS).agg(F.count("*").alias("n_rows"))


def snapshot_pairs(sizes: DataFrame, only: str = "true") -> DataFrame:
    """Pair each grid from :func:`grid_sizes` with its preceding snapshot, ``previous_no``, and sum their ``n_rows``.

    A pair is kept if the SQL predicate ``only`` is true for at least one of its two grids.
    """
    window_sql = "OVER (PARTITION BY plate_id ORDER BY snapshot_no)"
    return (
        sizes.selectExpr(
            *GRID_KEYS,
            f"lag(snapshot_no) {window_sql} AS previous_no",
            f"n_rows + lag(n_rows) {window_sql} AS n_rows",
            f"({only}) OR lag({only}) {window_sql} AS is_wanted",
        )
        .filter("previous_no IS NOT NULL AND is_wanted")
        .drop("is_wanted")
    )


def snapshot_changes(cells: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute :func:`grid_max_change` for each row of :func:`snapshot_pairs`, with nulls if no cells are comparable."""
    pair_summary = GroupSummary(pairs, "n_rows")
    before = pair_summary.attach(
        cells.withColumnRenamed("snapshot_no", "previous_no"),
        ["plate_id", "previous_no"],
    )
    changes = grid_max_change(before, pair_summary.attach(cells, GRID_KEYS))
    return (
        pair_summary.table.drop("n_rows")
        .join(changes, list(GRID_KEYS), "left")
        .fillna({"n_compared": 0})
    )


def summarize_convergence(
    grids: DataFrame, tol: float = CONVERGENCE_TOLERANCE
) -> DataFrame:
    """Return each plate's first converged snapshot and latest change, given grids with a ``max_change`` column."""
    return grids.groupBy("plate_id").agg(
        F.expr("count(*) AS n_snapshots"),
        F.expr(
            f"min(snapshot_no) FILTER (WHERE max_change <= {double_sql(tol)}) AS settled_no"
        ),
        F.expr("max_by(max_change, snapshot_no) AS last_change"),
    )


def get_latest_readings(cells: DataFrame) -> DataFrame:
    """Return each position's known reading with the highest ``snapshot_no``, or nulls. Supports streaming input."""
    known_snapshot_sql = f"IF({IS_KNOWN}, snapshot_no, NULL)"
    return cells.groupBy("plate_id", "r", "c").agg(
        F.expr(f"max({known_snapshot_sql}) AS snapshot_no"),
        F.expr(f"max_by(temperature, {known_snapshot_sql}) AS temperature"),
    )


def _deduplicate_cells(cells: DataFrame) -> DataFrame:
    return (
        cells.select(*CELL_KEYS, finite_or_null("temperature"))
        .groupBy(*CELL_KEYS)
        .agg(F.expr("max(temperature) AS temperature"), F.expr("count(*) AS n_copies"))
    )
