"""Low-cost approximations of signal density. Their error bounds are deterministic, not probabilistic."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql
from starsieve.operators.matching import CellJoin
from starsieve.operators.matching.bands import (
    as_bands,
    point_cell_key,
    explode_probe_cells,
)
from starsieve.operators.signals.counts import TOLERANCES, count_matches
from starsieve.operators.skew import join_summary
from starsieve.workspace import materialize

# Coordinates snap to a lattice whose step is this fraction of the tolerance.
_LATTICE_STEP_RATIO = 0.4

# Beyond this many steps from zero a double lacks the precision to snap, so it is left unchanged.
_MAX_LATTICE_STEPS = 2.0**40


def approx_neighbor_counts(
    signals: DataFrame, tolerances: Mapping[str, float] = TOLERANCES
) -> DataFrame:
    """Add ``n_estimate``, which lies between a signal's exact counts at 0.8 and 1.2 times the tolerance.

    Signals are snapped to a lattice and only its nodes are matched. A node has at most 125
    neighbours, regardless of signal density.
    """
    node_tolerances = {
        f"node_{axis}": tolerance for axis, tolerance in tolerances.items()
    }
    snapped = materialize(signals).selectExpr(
        "*",
        *(
            f"{_snap_sql(axis, tolerance)} AS node_{axis}"
            for axis, tolerance in tolerances.items()
        ),
    )
    weights = materialize(
        snapped.groupBy(*node_tolerances).agg(F.count("*").alias("weight"))
    )
    estimates = CellJoin(weights, weights, node_tolerances).summary(
        {"n_estimate": ("sum", "weight")}
    )
    return join_summary(snapped, estimates, list(node_tolerances), "weight").select(
        *signals.columns, "n_estimate"
    )


def approx_densest_signal(
    signals: DataFrame,
    tolerances: Mapping[str, float] = TOLERANCES,
    min_ratio: float = 0.9,
) -> DataFrame:
    """Return one signal whose exact ``n_neighbors`` is at least ``min_ratio`` times the maximum.

    The number of rows that probe a cell is an upper bound on the count of every signal in it. Matches are counted
    in the cell with the highest bound, then only in cells whose bound times ``min_ratio`` exceeds that result.
    ``signals`` may contain duplicates: they only loosen the bounds, and allowing them avoids a shuffle of the archive.
    """
    bands = as_bands(tolerances)
    columns = ["signal_id", *tolerances, "t"]
    probe_cells = explode_probe_cells(signals.select(*columns), bands)
    bounds = materialize(probe_cells.groupBy("_cell").agg(F.count("*").alias("bound")))

    def find_densest_in_cells(cells: DataFrame) -> DataFrame:
        nearby_signals = materialize(
            join_summary(probe_cells, cells, ["_cell"], "bound")
            .groupBy(*columns)
            .agg(
                F.bool_or(point_cell_key(bands) == F.col("_cell")).alias("lives_there")
            )
        )
        return _select_densest(
            count_matches(
                nearby_signals.filter("lives_there").select(*columns),
                nearby_signals,
                tolerances,
            )
        )

    best = materialize(
        find_densest_in_cells(bounds.orderBy(F.desc("bound"), "_cell").limit(1))
    )
    best_row = best.first()
    candidate_cells = bounds.filter(
        F.col("bound") * min_ratio > (best_row["n_neighbors"] if best_row else 0)
    )
    return (
        best
        if candidate_cells.isEmpty()
        else _select_densest(best.union(find_densest_in_cells(candidate_cells)))
    )


def _select_densest(counts: DataFrame) -> DataFrame:
    return counts.orderBy(F.desc("n_neighbors"), "signal_id").limit(1)


def _snap_sql(axis: str, tolerance: float) -> str:
    step = double_sql(_LATTICE_STEP_RATIO * tolerance)
    return f"IF(abs({axis} / {step}) < {double_sql(_MAX_LATTICE_STEPS)}, rint({axis} / {step}) * {step}, {axis})"
