"""Queries over radio detections.

Two detections match when ascension, declination and frequency each differ by less than 0.2.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsieve.jobs.interference_filter import filter_interference
from starsieve.jobs.pulsar_search import search_pulsar
from starsieve.jobs.pulsar_timing import time_pulsars
from starsieve.jobs.signal_counts import open_counts_store, merge_signal_counts
from starsieve.jobs.source_catalog import build_catalog, update_catalog
from starsieve.operators.matching import tolerance_join
from starsieve.operators.records import IS_OK, parse_signal_lines
from starsieve.operators.signals import counts
from starsieve.operators.signals.counts import SITE_COLUMNS, TOLERANCES
from starsieve.operators.signals.estimates import (
    approx_neighbor_counts,
    approx_densest_signal,
)
from starsieve.operators.signals.linking import link_sources, source_drift
from starsieve.operators.signals.periods import pulse_periods
from starsieve.plans.staging import as_text_files
from starsieve.sources.outputs import write_table
from starsieve.sources.tables import (
    filter_located_signals,
    read_table,
    table_path,
    clean_signals,
)
from starsieve.workspace import materialize, scratch_folder

SWEPT_TOLERANCES = (0.05, 0.1, 0.2, 0.4)


def pulsar_search_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Find the densest source in the raw detection files and return one row per detection time."""
    output = output or scratch_folder(spark, "pulsar-search")
    return search_pulsar(spark, as_text_files(spark, sf_dir, "signal_lines"), output)


def pulsar_timing_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Return each repeating source's fitted period and timing residual, and whether it qualifies as a pulsar."""
    output = output or scratch_folder(spark, "pulsar-timing")
    sources = time_pulsars(spark, table_path(sf_dir, "radio_signals"), output)
    return sources.drop(*SITE_COLUMNS)


def source_catalog_update_job(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Build a source catalog from the archive, merge in the raw detection files, and report each source's status."""
    output = output or scratch_folder(spark, "source-catalog")
    build_catalog(spark, table_path(sf_dir, "radio_signals"), f"{output}/catalog")
    return update_catalog(
        spark,
        f"{output}/catalog",
        as_text_files(spark, sf_dir, "signal_lines"),
        f"{output}/update",
    )


def signal_interference_filter(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write clean and interference detections separately, and return each with its channel's sky coverage."""
    output = output or scratch_folder(spark, "interference")
    flagged = filter_interference(spark, table_path(sf_dir, "radio_signals"), output)
    return flagged.select(
        "signal_id", "frequency", "n_patches", "usual_patches", "is_interference"
    )


def signal_densest_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the archive's position and frequency with the most matches, and its first and last detection times."""
    densest_source = counts.densest_source(_read_archive(spark, sf_dir))
    return densest_source.select(
        *SITE_COLUMNS, "n_blips", "first_t", "last_t", "time_span"
    )


def signal_tolerance_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every ordered pair of matching detections, including self-matches."""
    signals = materialize(_read_archive(spark, sf_dir).drop("received_at"))
    return counts.anchor_times(tolerance_join(signals.drop("t"), signals, TOLERANCES))


def signal_neighbor_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and time span of matching detections for each detected position and frequency."""
    return counts.neighbor_counts(_read_archive(spark, sf_dir))


def signal_top_sources(spark: SparkSession, sf_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` positions and frequencies by number of distinct matching detections."""
    ranked = counts.top_sources(
        signal_neighbor_counts(spark, sf_dir), k, by="n_neighbors"
    )
    return ranked.select("rank_no", *SITE_COLUMNS, "n_neighbors", "time_span")


def signal_source_detections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every detection that belongs to the archive's densest source."""
    densest_source = counts.densest_source(_read_archive(spark, sf_dir))
    # Deduplicate after matching, so that only the densest source's detections are shuffled.
    detections = counts.source_detections(
        filter_located_signals(read_table(spark, sf_dir, "radio_signals")),
        densest_source,
    )
    source_columns = [f"source_{axis}" for axis in SITE_COLUMNS]
    return detections.select(
        "signal_id", "t", *source_columns, "n_blips", "time_span"
    ).dropDuplicates(["signal_id"])


def signal_source_peaks(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return a catalog of repeating sources, with one row per local peak in detection density."""
    output = output or scratch_folder(spark, "source-catalogue")
    peaks = counts.source_peaks(_read_archive(spark, sf_dir)).select(
        "signal_id", *SITE_COLUMNS, "n_neighbors", "time_span"
    )
    return write_table(peaks, output)


def signal_source_significance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each density peak's signal-to-noise ratio against the background within 1 degree and 1 MHz."""
    signals = materialize(_read_archive(spark, sf_dir))
    peaks = counts.source_peaks(signals).select(
        "signal_id", *SITE_COLUMNS, "n_neighbors"
    )
    return counts.source_significance(peaks, signals)


def signal_pulse_periods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pulse period for each position and frequency with repeated detections."""
    return pulse_periods(
        filter_located_signals(read_table(spark, sf_dir, "radio_signals"))
    )


def signal_linked_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign detections to sources by connected components of matches, so that drifting sources are not split."""
    return link_sources(_read_archive(spark, sf_dir))


def signal_source_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each linked source's frequency drift rate, in MHz per second."""
    return source_drift(_read_archive(spark, sf_dir))


def signal_isolated_noise(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write isolated and repeating detections to separate tables, and return the isolated ones."""
    output = output or scratch_folder(spark, "isolated-noise")
    flagged = materialize(
        counts.flag_isolated(
            _read_archive(spark, sf_dir).select("signal_id", *SITE_COLUMNS, "t")
        )
    )
    write_table(
        flagged.filter("NOT is_isolated").drop("is_isolated"), f"{output}/repeating"
    )
    return write_table(
        flagged.filter("is_isolated").drop("is_isolated"), f"{output}/isolated"
    )


def signal_cross_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-match detections in the new files against the archive, to distinguish known sources from new ones."""
    lines = parse_signal_lines(read_table(spark, sf_dir, "signal_lines")).filter(IS_OK)
    matched = counts.cross_match(
        lines.select("file_id", "line_no", *SITE_COLUMNS), _read_archive(spark, sf_dir)
    )
    return matched.select("file_id", "line_no", "n_matches", "nearest_id", "separation")


def signal_tolerance_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the densest source and the number of matching pairs at each tolerance."""
    return counts.tolerance_sweep(_read_archive(spark, sf_dir), SWEPT_TOLERANCES)


def signal_daily_densest_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the densest source among each day's detections."""
    return counts.daily_densest_source(_read_archive(spark, sf_dir)).drop("n_pairs")


def signal_neighbor_counts_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each detection's neighbor count, at a cost independent of density."""
    return approx_neighbor_counts(
        _read_archive(spark, sf_dir).select("signal_id", *SITE_COLUMNS)
    )


def signal_densest_source_approx(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a detection with at least 90% of the maximum neighbor count, along with the archive size."""
    signals = filter_located_signals(read_table(spark, sf_dir, "radio_signals"))
    n_signals = signals.agg(F.count_distinct("signal_id")).first()[0]
    return approx_densest_signal(signals).selectExpr(
        "signal_id",
        *SITE_COLUMNS,
        "n_neighbors AS n_estimate",
        f"{n_signals}L AS n_signals",
    )


def signal_counts_merge(
    spark: SparkSession,
    sf_dir: str,
    cutoff_date: str = "2025-03-25",
    output: str | None = None,
) -> DataFrame:
    """Store match counts for detections before the cutoff, merge in the rest, and report each merge action."""
    output = output or scratch_folder(spark, "signal-counts")
    signals = read_table(spark, sf_dir, "radio_signals")
    is_before_cutoff = F.col("received_at") < F.lit(cutoff_date).cast("timestamp_ntz")
    store = open_counts_store(spark, output)
    merge_signal_counts(store, clean_signals(signals.filter(is_before_cutoff)))
    previous_version = store.version
    merge_signal_counts(store, clean_signals(signals.filter(~is_before_cutoff)))
    return store.read("counts").selectExpr(
        "signal_id",
        "n_neighbors",
        "first_t",
        "last_t",
        f"IF(version > {previous_version}, merge_action, 'unchanged') AS merge_action",
    )


def _read_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return clean_signals(read_table(spark, sf_dir, "radio_signals"))
