"""Streaming jobs on radio detections.

A detection can match one from any earlier batch, so history must never expire. It is kept in a
Parquet store rather than in executor state, and each batch reads only the nearby grid cells.
"""

from math import inf, nextafter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsieve.jobs.signal_counts import COUNTS_TABLE, compute_count_updates
from starsieve.operators.matching import Band, Tolerances
from starsieve.operators.records import IS_OK, parse_signal_lines
from starsieve.operators.signals.counts import SITE_COLUMNS, TOLERANCES, top_sources
from starsieve.sources.store import Store, Table
from starsieve.sources.tables import clean_signals
from starsieve.streaming.sink import commit_batches

_INGEST_TABLES = {
    "records": Table(
        "file_id long, line_no long, ascension double, declination double, t double, frequency double"
    ),
    "quarantine": Table("file_id long, line_no long, line_text string, reason string"),
}
_DENSEST_SOURCE_TABLES = {
    "counts": COUNTS_TABLE,
    "winners": Table(
        "ascension double, declination double, frequency double, n_blips long, time_span double"
    ),
}
_ALERT_TABLES = {
    "counts": COUNTS_TABLE,
    "alerts": Table(
        "signal_id long, t double, n_forerunners long, previous_t double",
        keys=["signal_id"],
    ),
}


def ingest_store(spark: SparkSession, output: str) -> Store:
    """Return the output store of :func:`load_signal_lines`, with tables ``records`` and ``quarantine``."""
    return Store(spark, output, _INGEST_TABLES)


def load_signal_lines(
    lines: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming line exactly once, either as a typed record or to the quarantine table."""

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "records": batch_df.filter(IS_OK),
            "quarantine": batch_df.filter(f"NOT {IS_OK}").withColumnRenamed(
                "status", "reason"
            ),
        }

    return commit_batches(
        parse_signal_lines(lines),
        ingest_store(lines.sparkSession, output),
        compute_changes,
        every,
    )


def densest_source_store(spark: SparkSession, output: str) -> Store:
    """Return the output store of :func:`track_densest_source`: ``counts``, and ``winners`` with one row per batch."""
    return Store(spark, output, _DENSEST_SOURCE_TABLES)


def read_latest_densest_source(store: Store) -> DataFrame:
    """Read the densest source as of the latest batch: one row, or none before the first valid signal."""
    return (
        store.read("winners").filter(F.col("version") == store.version).drop("version")
    )


def track_densest_source(
    signals: DataFrame,
    output: str,
    tolerances: Tolerances = TOLERANCES,
    every: str | None = None,
) -> StreamingQuery:
    """Publish the site with the most matching detections (``n_blips``) after each batch.

    Counts never decrease, so the new top site is either the previous one or a site updated by the batch.
    """
    store = densest_source_store(signals.sparkSession, output)

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        counts_df = compute_count_updates(store, clean_signals(batch_df), tolerances)
        sites_df = counts_df.groupBy(*SITE_COLUMNS).agg(
            F.expr("sum(n_neighbors) AS n_blips"),
            F.expr("max(last_t) - min(first_t) AS time_span"),
        )
        return {
            "counts": counts_df,
            "winners": top_sources(
                sites_df.unionByName(read_latest_densest_source(store))
            ),
        }

    return commit_batches(signals, store, compute_changes, every)


def alert_store(spark: SparkSession, output: str) -> Store:
    """Return the output store of :func:`raise_repeat_alerts`, with tables ``counts`` and ``alerts``."""
    return Store(spark, output, _ALERT_TABLES)


def raise_repeat_alerts(
    signals: DataFrame,
    output: str,
    within_seconds: float = 60.0,
    tolerances: Tolerances = TOLERANCES,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert an alert for each signal that matches earlier signals up to ``within_seconds`` before it.

    A late-arriving signal creates or updates the alerts of the matching signals that follow it. Time is an
    extra dimension of the stored grid cells, so a batch reads only the history around its own time range.
    """
    store = alert_store(signals.sparkSession, output)
    lookback_tolerances = {**tolerances, "t": Band(0.0, nextafter(within_seconds, inf))}

    def compute_changes(batch_df: DataFrame) -> dict[str, DataFrame]:
        counts_df = compute_count_updates(
            store, clean_signals(batch_df).filter("t IS NOT NULL"), lookback_tolerances
        )
        alerts_df = counts_df.filter("n_neighbors > 0").selectExpr(
            "signal_id", "t", "n_neighbors AS n_forerunners", "last_t AS previous_t"
        )
        return {"counts": counts_df, "alerts": alerts_df}

    return commit_batches(signals, store, compute_changes, every)
