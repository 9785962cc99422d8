"""Impute missing readings in temperature grids."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.operators.grids.relaxation import grid_fill_gaps
from starsieve.operators.grids.summaries import CONVERGENCE_TOLERANCE
from starsieve.sources.outputs import write_table
from starsieve.sources.tables import SCHEMAS

MAX_SWEEPS = 50


def fill_plate_gaps(
    spark: SparkSession,
    path: str,
    output: str,
    max_sweeps: int = MAX_SWEEPS,
    tol: float = CONVERGENCE_TOLERANCE,
) -> DataFrame:
    """Fill the missing cells of every grid in a Parquet table of plate cells and return all cells.

    Writes ``grids`` (observed and imputed cells, with each grid's convergence status) and
    ``changes`` (each grid's maximum change per sweep) under ``output``.
    """
    result = grid_fill_gaps(
        spark.read.schema(SCHEMAS["plate_cells"]).parquet(path), max_sweeps, tol
    )
    write_table(result.history.drop("mean"), f"{output}/changes")
    return write_table(result.cells, f"{output}/grids")
