"""Build source catalogue entries and update them incrementally from new detections.

Each signal has a *key*: a struct that sorts archive signals first, by id, followed by file records, by file
and line. A source's key is the minimum key of its signals, so it does not depend on arrival order.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.operators.components import label_by_min_node
from starsieve.operators.signals.counts import SITE_COLUMNS
from starsieve.operators.signals.linking import link_sources
from starsieve.operators.skew import join_summary, broadcast_if_small
from starsieve.workspace import store

SIGNAL_KEY_TYPE = "struct<is_line: int, id: long, line_no: long>"

_ENTRY_AGGREGATES = {
    "n_archive": "sum",
    "n_new": "sum",
    "n_previous": "sum",
    "first_t": "min",
    "last_t": "max",
}


class CatalogChanges(NamedTuple):
    signals: DataFrame  # the new signals, each with its ``source``
    sources: DataFrame  # the entries that are new or have gained signals
    merges: DataFrame | None = (
        None  # maps each merged ``source`` to the source it was ``merged_into``
    )


def key_archive_signals(signals: DataFrame) -> DataFrame:
    """Replace the ``signal_id`` of distinct archive signals with their signal key."""
    return signals.selectExpr(
        "struct(0 AS is_line, signal_id AS id, 0L AS line_no) AS signal_id",
        *SITE_COLUMNS,
        "t",
    )


def key_file_signals(records: DataFrame) -> DataFrame:
    """Convert detection file records to signals keyed by file id and line number."""
    return records.selectExpr(
        "struct(1 AS is_line, file_id AS id, line_no) AS signal_id", *SITE_COLUMNS, "t"
    )


def format_signal_key(key_col: str) -> Column:
    """Format a signal key for display, as the signal's id or ``file_id:line_no``."""
    return F.expr(
        f"IF({key_col}.is_line = 0, string({key_col}.id), {key_col}.id || ':' || {key_col}.line_no)"
    )


def build_initial_catalog(
    archive: DataFrame, tolerances: Mapping[str, float]
) -> CatalogChanges:
    """Build the catalogue from the archive alone."""
    signals = _assign_sources(archive, tolerances)
    return CatalogChanges(
        signals, _aggregate_entries(signals).withColumn("n_previous", F.lit(1))
    )


def compute_catalog_changes(
    new_signals: DataFrame,
    nearby_signals: DataFrame,
    source_mapping: DataFrame,
    existing_entries: DataFrame,
    tolerances: Mapping[str, float],
) -> CatalogChanges:
    """Compute the changes from ``new_signals``, given earlier ``nearby_signals`` and their sources' ``existing_entries``.

    Both signal tables are read more than once, so they should be stored. ``source_mapping`` maps each merged
    ``stored_as`` key to its current ``source``, with ``n_nearby``, the number of signals stored under that key.

    Connected components are computed over these signals only. The rest of an existing source is already linked to
    them, so its entry represents the whole source, however far it extends.
    """
    combined = new_signals.unionByName(
        nearby_signals.select(*new_signals.columns, "stored_as"),
        allowMissingColumns=True,
    )
    components = _assign_sources(
        combined, tolerances, stored=True, is_new=F.isnull("stored_as")
    )
    existing_signals = components.filter("NOT is_new").selectExpr(
        "signal_id", "source AS a", "stored_as"
    )
    existing_signals = join_summary(
        existing_signals, source_mapping, ["stored_as"], "n_nearby", "left"
    )
    edges = (
        existing_signals.selectExpr("a", "coalesce(source, stored_as) AS b")
        .filter("a != b")
        .distinct()
    )
    renames = broadcast_if_small(label_by_min_node(edges).toDF("source", "renamed"))

    signals = components.filter("is_new").drop("stored_as", "is_new")
    partial_entries = store(
        _aggregate_entries(signals)
        .withColumn("is_known", F.lit(False))
        .unionByName(
            existing_entries.select(
                "source", *_ENTRY_AGGREGATES, F.lit(True).alias("is_known")
            )
        )
        .join(renames, "source", "left")
        .withColumn("renamed", F.coalesce("renamed", "source"))
    )
    renamed_entries = partial_entries.filter("source != renamed")
    new_signal_renames = renamed_entries.filter("NOT is_known").selectExpr(
        "source", "renamed", "n_archive + n_new AS n_signals"
    )
    return CatalogChanges(
        join_summary(
            signals, new_signal_renames, ["source"], "n_signals", "left"
        ).selectExpr(*new_signals.columns, "coalesce(renamed, source) AS source"),
        partial_entries.groupBy(F.col("renamed").alias("source"))
        .agg(
            *(
                F.expr(f"{agg_func}({name}) AS {name}")
                for name, agg_func in _ENTRY_AGGREGATES.items()
            ),
            F.expr("every(is_known) AS idle"),
        )
        .filter("NOT idle")
        .drop("idle"),
        renamed_entries.filter("is_known").selectExpr(
            "source", "renamed AS merged_into"
        ),
    )


def format_entries(entries: DataFrame) -> DataFrame:
    """Format entries for display. ``n_previous`` and ``status`` are relative to the archive-only catalogue."""
    return entries.withColumn("source_key", format_signal_key("source")).selectExpr(
        "source_key",
        "n_archive",
        "n_new",
        "n_previous",
        "CASE WHEN n_previous = 0 THEN 'new' WHEN n_previous > 1 THEN 'merged' "
        "WHEN n_new > 0 THEN 'grown' ELSE 'unchanged' END AS status",
        "last_t - first_t AS time_span",
    )


def _assign_sources(
    signals: DataFrame,
    tolerances: Mapping[str, float],
    stored: bool = False,
    **flags: Column,
) -> DataFrame:
    """Add each signal's ``source`` and the ``flags`` columns that partition the stored result."""
    linked = link_sources(
        signals,
        tolerances,
        carry=signals.drop("signal_id").columns,
        flags=flags,
        stored=stored,
    )
    return linked.selectExpr(*signals.columns, *flags, "source_id AS source")


def _aggregate_entries(signals: DataFrame) -> DataFrame:
    return signals.groupBy("source").agg(
        F.expr("count_if(signal_id.is_line = 0) AS n_archive"),
        F.expr("count_if(signal_id.is_line = 1) AS n_new"),
        F.expr("0L AS n_previous"),
        F.expr("min(t) AS first_t"),
        F.expr("max(t) AS last_t"),
    )
