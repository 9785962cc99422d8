"""Incrementally update per-signal match counts as new signals arrive."""

from pyspark.sql import DataFrame

from starsieve.operators.matching import CellJoin, Tolerances, near_any
from starsieve.operators.matching.bands import as_bands
from starsieve.operators.signals.counts import SITE_COLUMNS
from starsieve.sources.key_ranges import with_zorder_cells
from starsieve.workspace import materialize

_SIGNAL_COLUMNS = ("signal_id", *SITE_COLUMNS, "t")

# Stored signals are sorted by cells this many tolerances wide, so an incoming signal touches two or three cells.
_CELL_WIDTH_FACTOR = 5


def symmetric_match_margins(tolerances: Tolerances) -> dict[str, float]:
    """Return the maximum distance on each axis between two signals that match in either direction."""
    return {axis: max(map(abs, band)) for axis, band in as_bands(tolerances).items()}


def with_cell_key(signals: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Add the ``cell`` column, the Z-order sort key for stored signals."""
    return with_zorder_cells(signals, _cell_widths(tolerances))


def get_candidate_cells(incoming_df: DataFrame, tolerances: Tolerances) -> DataFrame:
    """Return every ``cell`` that may contain a match for an incoming signal, in either direction."""
    return with_zorder_cells(
        incoming_df, _cell_widths(tolerances), symmetric_match_margins(tolerances)
    ).select("cell")


def filter_nearby_signals(
    stored_df: DataFrame, incoming_df: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Filter stored signals to those close enough to match an incoming signal, in either direction."""
    return near_any(stored_df, incoming_df, symmetric_match_margins(tolerances))


def compute_count_upserts(
    nearby_df: DataFrame, incoming_df: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Return the rows to insert or update in the counts table for the incoming signals, with their ``merge_action``.

    ``nearby_df`` holds the existing rows returned by :func:`filter_nearby_signals`. A previously merged
    signal is among them, since it has the same coordinates, so it is detected as a duplicate and ignored.
    """
    existing_df = nearby_df.selectExpr(
        *_SIGNAL_COLUMNS, "n_neighbors", "first_t", "last_t", "false AS is_new"
    )
    new_df = incoming_df.join(nearby_df, "signal_id", "left_anti").selectExpr(
        *_SIGNAL_COLUMNS, "true AS is_new"
    )
    combined_df = materialize(existing_df.unionByName(new_df, allowMissingColumns=True))

    points = combined_df.selectExpr(
        *SITE_COLUMNS, "t", "1L AS n_all", "bigint(is_new) AS n_new"
    )
    match_stats = CellJoin(combined_df, points, tolerances).summary(
        {
            "n_all": ("sum", "n_all"),
            "n_new": ("sum", "n_new"),
            "earliest": ("min", "t"),
            "latest": ("max", "t"),
        }
    )
    return match_stats.filter("is_new OR n_new > 0").selectExpr(
        *_SIGNAL_COLUMNS,
        "IF(is_new, n_all, n_neighbors + n_new) AS n_neighbors",
        "least(first_t, earliest) AS first_t",
        "greatest(last_t, latest) AS last_t",
        "IF(is_new, 'inserted', 'updated') AS merge_action",
    )


def _cell_widths(tolerances: Tolerances) -> dict[str, float]:
    return {
        axis: _CELL_WIDTH_FACTOR * margin
        for axis, margin in symmetric_match_margins(tolerances).items()
    }
