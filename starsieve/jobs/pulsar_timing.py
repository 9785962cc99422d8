"""Build a catalogue of pulsars and their timing residuals from archived detections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.operators.signals.counts import (
    FREQUENCY_TOLERANCE,
    POSITION_TOLERANCE,
    SITE_COLUMNS,
    signal_tolerances,
)
from starsieve.operators.signals.linking import link_sources
from starsieve.operators.signals.timing import MIN_DISTINCT_TIMES, fit_pulse_timing
from starsieve.sources.outputs import write_table
from starsieve.sources.tables import SCHEMAS, clean_signals
from starsieve.workspace import store


def time_pulsars(
    spark: SparkSession,
    path: str,
    output: str,
    position_tolerance: float = POSITION_TOLERANCE,
    frequency_tolerance: float = FREQUENCY_TOLERANCE,
) -> DataFrame:
    """Fit a period to each group of linked detections and classify it as a pulsar or an irregular repeater.

    Returns ``sources``, with one row per source that has at least five distinct detection times. Also writes
    ``pulsars`` (periodic sources, with their mean position and frequency) and ``pulses`` (each timed
    pulse with its source, observing session and residual) under ``output``.
    """
    signals = clean_signals(
        spark.read.schema(SCHEMAS["radio_signals"]).parquet(path)
    ).filter("t IS NOT NULL")
    linked = link_sources(
        signals, signal_tolerances(position_tolerance, frequency_tolerance)
    )
    source_signals = store(
        signals.drop("received_at").join(
            linked.filter(f"source_size >= {MIN_DISTINCT_TIMES}"), "signal_id"
        )
    )
    timing = fit_pulse_timing(source_signals)
    write_table(timing.pulses, f"{output}/pulses")

    source_stats = source_signals.groupBy("source_id").agg(
        F.count("*").alias("n_signals"), *(F.avg(c).alias(c) for c in SITE_COLUMNS)
    )
    sources = write_table(
        source_stats.join(timing.sources, "source_id"), f"{output}/sources"
    )
    write_table(sources.filter("is_pulsar").drop("is_pulsar"), f"{output}/pulsars")
    return sources
