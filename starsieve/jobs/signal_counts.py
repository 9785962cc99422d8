"""Incrementally maintain a table of per-signal match counts as new detections arrive.

The table is clustered by position and frequency grid cell. Cell size is derived from the tolerances, so a
store must always be updated with the tolerances it was created with.
"""

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.matching import Tolerances
from starsieve.operators.signals.counts import TOLERANCES
from starsieve.operators.signals.updates import (
    get_candidate_cells,
    compute_count_upserts,
    filter_nearby_signals,
    with_cell_key,
)
from starsieve.sources.store import Store, Table
from starsieve.workspace import materialize

COUNTS_TABLE = Table(
    "signal_id long, ascension double, declination double, frequency double, t double, "
    "n_neighbors long, first_t double, last_t double, merge_action string, cell long",
    keys=["signal_id"],
    cluster_by="cell",
)


def open_counts_store(spark: SparkSession, path: str) -> Store:
    """Open the store at ``path``. Its ``counts`` table has one row per signal."""
    return Store(spark, path, {"counts": COUNTS_TABLE})


def merge_signal_counts(
    store: Store, new_signals: DataFrame, tolerances: Tolerances = TOLERANCES
) -> None:
    """Insert new signals and update the rows that gain neighbours. Signals already in the store are ignored."""
    upserts = compute_count_updates(store, new_signals, tolerances)
    if not upserts.isEmpty():
        store.commit({"counts": upserts})
        store.compact_in_tiers()


def compute_count_updates(
    store: Store, new_signals: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Return the rows to upsert into ``counts``."""
    new_signals = materialize(new_signals)
    nearby_signals = read_nearby_signals(store, "counts", new_signals, tolerances)
    return materialize(
        with_cell_key(
            compute_count_upserts(nearby_signals, new_signals, tolerances), tolerances
        )
    )


def read_nearby_signals(
    store: Store, table: str, new_signals: DataFrame, tolerances: Tolerances
) -> DataFrame:
    """Read the stored signals near ``new_signals``, scanning only the pages that hold candidate cells."""
    candidate_cells = get_candidate_cells(new_signals, tolerances)
    return materialize(
        store.read(
            table,
            lambda df: filter_nearby_signals(df, new_signals, tolerances),
            candidate_cells,
        )
    )
