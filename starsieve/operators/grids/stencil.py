"""Five-point stencil operations: neighbour lookup, smoothing and hot spot detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql, finite_sql

GRID_KEYS = ("plate_id", "snapshot_no")
CELL_KEYS = (*GRID_KEYS, "r", "c")
CELL_SCHEMA = "plate_id long, snapshot_no long, r long, c long"

# The (r, c) offset of each neighbour, in summation order.
NEIGHBOR_OFFSETS = {
    "below": (1, 0),
    "above": (-1, 0),
    "to_right": (0, 1),
    "to_left": (0, -1),
}

IS_KNOWN = f"coalesce({finite_sql('temperature')}, false)"
VALUE_OR_NAN = f"IF({IS_KNOWN}, temperature, double('nan')) AS value"

_IS_INTERIOR = f"coalesce({finite_sql('temperature', *NEIGHBOR_OFFSETS)}, false)"
_NEIGHBOR_MEAN = f"0.25D * ({' + '.join(NEIGHBOR_OFFSETS)})"


def with_neighbors(cells: DataFrame) -> DataFrame:
    """Return one row per cell with its own and its neighbours' temperatures: NaN if missing, null if absent.

    Each cell is exploded to its five stencil positions and pivoted in a single aggregation. The shuffle
    key is the position, so large grids cause no skew, and the same aggregation removes duplicates.
    """
    offsets = {"temperature": (0, 0)} | NEIGHBOR_OFFSETS
    targets_sql = ", ".join(
        f"struct(r - ({dr}) AS r, c - ({dc}) AS c, {i} AS role)"
        for i, (dr, dc) in enumerate(offsets.values())
    )
    return (
        cells.selectExpr(*GRID_KEYS, VALUE_OR_NAN, f"inline(array({targets_sql}))")
        .groupBy(*CELL_KEYS)
        .agg(
            *(
                F.expr(f"max(IF(role = {i}, value, NULL)) AS {name}")
                for i, name in enumerate(offsets)
            )
        )
        .filter("temperature IS NOT NULL")
    )


def grid_smooth(cells: DataFrame) -> DataFrame:
    """Compute each cell's ``smoothed`` value, which for an interior cell is the mean of its four neighbours.

    ``is_interior`` is true if the cell and all four neighbours are known. Other cells keep their value,
    or are null if it is missing.
    """
    return with_neighbors(cells).selectExpr(
        *CELL_KEYS,
        f"{_IS_INTERIOR} AS is_interior",
        f"CASE WHEN {_IS_INTERIOR} THEN {_NEIGHBOR_MEAN} WHEN {IS_KNOWN} THEN temperature END AS smoothed",
    )


def find_hot_spots(cells: DataFrame, threshold: float = 5.0) -> DataFrame:
    """Return interior cells whose ``excess`` over their ``neighbor_mean`` exceeds ``threshold`` in absolute value."""
    return (
        with_neighbors(cells)
        .filter(_IS_INTERIOR)
        .selectExpr(*CELL_KEYS, "temperature", f"{_NEIGHBOR_MEAN} AS neighbor_mean")
        .selectExpr("*", "temperature - neighbor_mean AS excess")
        .filter(f"abs(excess) > {double_sql(threshold)}")
    )
