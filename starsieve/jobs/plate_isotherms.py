"""Extract contour lines from temperature grids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.grids.isotherms import (
    DEFAULT_LEVELS,
    isotherm_segments,
    summarize_isotherms,
)
from starsieve.sources.outputs import write_table
from starsieve.sources.tables import SCHEMAS


def trace_isotherms(
    spark: SparkSession,
    path: str,
    output: str,
    levels: Sequence[float] = DEFAULT_LEVELS,
) -> DataFrame:
    """Trace the isotherms of every grid in a Parquet table of plate cells.

    Returns ``isotherms``, with each contour's size and whether it is closed. Also writes ``segments``
    under ``output``, with each segment's endpoints and the contour it belongs to.
    """
    cells = spark.read.schema(SCHEMAS["plate_cells"]).parquet(path)
    segments = write_table(isotherm_segments(cells, levels), f"{output}/segments")
    return write_table(summarize_isotherms(segments), f"{output}/isotherms")
