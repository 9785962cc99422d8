"""Queries over temperature grids. A grid is one snapshot of one plate."""

from pyspark.sql import DataFrame, SparkSession

from starsieve.jobs.plate_gap_fill import fill_plate_gaps
from starsieve.jobs.plate_isotherms import trace_isotherms
from starsieve.operators.grids import summaries
from starsieve.operators.grids.gaps import summarize_gaps
from starsieve.operators.grids.relaxation import grid_smooth_repeatedly
from starsieve.operators.grids.steady import fill_steady_state
from starsieve.operators.grids.stencil import CELL_KEYS, grid_smooth, find_hot_spots
from starsieve.sources.outputs import write_table
from starsieve.sources.tables import read_table, table_path
from starsieve.workspace import scratch_folder


def plate_gap_fill_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fill gaps with up to 50 relaxation sweeps, write the grids, and return the cells that were missing."""
    output = output or scratch_folder(spark, "gap-fill")
    grids = fill_plate_gaps(spark, table_path(sf_dir, "plate_cells"), output)
    return grids.filter("is_missing").selectExpr(
        *CELL_KEYS,
        "temperature AS filled_temperature",
        "sweeps",
        "last_change",
        "converged"
    )


def plate_steady_fill_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fill each missing cell to within 0.01 of the steady-state solution, regardless of gap size."""
    return fill_steady_state(_read_cells(spark, sf_dir)).drop("error_bound")


def plate_coverage_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each grid's completeness: its bounds, duplicate rows, missing readings and absent cells."""
    return summaries.summarize_coverage(_read_cells(spark, sf_dir))


def plate_smooth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Smooth each grid once, replacing every interior cell with the mean of its four neighbors."""
    return grid_smooth(_read_cells(spark, sf_dir))


def plate_smoothing_history(
    spark: SparkSession, sf_dir: str, max_sweeps: int = 20, output: str | None = None
) -> DataFrame:
    """Smooth the grids until convergence or ``max_sweeps``, write them, and return the maximum change per sweep."""
    output = output or scratch_folder(spark, "smoothed-grids")
    smoothed = grid_smooth_repeatedly(_read_cells(spark, sf_dir), max_sweeps)
    write_table(smoothed.cells, output)
    return smoothed.history.withColumnRenamed("mean", "interior_mean")


def plate_max_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the size and location of the largest change between consecutive snapshots of each plate."""
    cells = _read_cells(spark, sf_dir)
    return summaries.snapshot_changes(
        cells, summaries.snapshot_pairs(summaries.grid_sizes(cells))
    )


def plate_gap_regions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each connected component of missing cells, including its size and known boundary cells."""
    return summarize_gaps(_read_cells(spark, sf_dir))


def plate_hot_spots(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cells more than 5 degrees from their neighbors' mean: heat sources, sinks or faulty sensors."""
    return find_hot_spots(_read_cells(spark, sf_dir))


def plate_heatmap_tiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Downsample each grid into tiles of 8x8 cells, for heat maps of plates of any size."""
    return summaries.heatmap_tiles(_read_cells(spark, sf_dir))


def plate_isotherms(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each grid's isotherms from 10 to 90 degrees in steps of 10, and write their segments."""
    isotherms = trace_isotherms(
        spark,
        table_path(sf_dir, "plate_cells"),
        output or scratch_folder(spark, "isotherms"),
    )
    return isotherms.withColumn("level", isotherms["level"].cast("int"))


def _read_cells(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "plate_cells")
