"""Find the densest radio source in raw detection files."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.jobs.loading import load_signal_files
from starsieve.operators.signals.counts import (
    FREQUENCY_TOLERANCE,
    POSITION_TOLERANCE,
    densest_source,
    detection_times,
    signal_tolerances,
    source_detections,
)
from starsieve.sources.outputs import write_table


def search_pulsar(
    spark: SparkSession,
    path: str,
    output: str,
    position_tolerance: float = POSITION_TOLERANCE,
    frequency_tolerance: float = FREQUENCY_TOLERANCE,
    strict: bool = False,
) -> DataFrame:
    """Find the position and frequency with the most matching detections and return a report on that source.

    Writes ``signals`` (parsed records and quarantined lines), ``winner`` (one row for the densest source)
    and ``report`` (that source, its count and its time span, with one row per detection time) under ``output``.
    """
    tolerances = signal_tolerances(position_tolerance, frequency_tolerance)
    signals = load_signal_files(spark, path, f"{output}/signals", strict).records.drop(
        "file_id", "line_no"
    )
    top_source = write_table(densest_source(signals, tolerances), f"{output}/winner")
    return write_table(
        detection_times(source_detections(signals, top_source, tolerances)),
        f"{output}/report",
    )
