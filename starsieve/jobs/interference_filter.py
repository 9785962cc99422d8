"""Split archived detections into clean signals and radio frequency interference."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.signals.interference import channel_spread, flag_interference
from starsieve.sources.outputs import write_table
from starsieve.sources.tables import SCHEMAS, clean_signals
from starsieve.workspace import store


def filter_interference(
    spark: SparkSession, path: str, output: str, factor: int = 10
) -> DataFrame:
    """Flag detections on channels with unusually wide sky coverage as interference.

    Returns all detections with an ``is_interference`` flag. Writes the ``clean`` and ``interfering``
    detections and the flagged ``channels`` under ``output``.
    """
    signals = clean_signals(spark.read.schema(SCHEMAS["radio_signals"]).parquet(path))
    channels = store(channel_spread(signals, factor=factor))
    write_table(channels.filter("is_interference"), f"{output}/channels")
    flagged = flag_interference(signals, channels)
    clean = write_table(flagged.filter("NOT is_interference"), f"{output}/clean")
    return clean.union(
        write_table(flagged.filter("is_interference"), f"{output}/interfering")
    )
