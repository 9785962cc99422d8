"""Count the detections around each position and frequency, and rank the results."""

from collections.abc import Mapping, Sequence
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numeric import double_sql
from starsieve.operators.matching import CellJoin, Tolerances, within_tolerance
from starsieve.operators.matching.bands import (
    as_bands,
    point_cell_key,
    explode_probe_cells,
)
from starsieve.operators.ordering import get_top_k
from starsieve.workspace import materialize

POSITION_TOLERANCE = 0.2  # degrees
FREQUENCY_TOLERANCE = 0.2  # MHz

# The coordinates that identify a site: one exact position and frequency.
SITE_COLUMNS = ("ascension", "declination", "frequency")

_SITE_MEASURES = {
    "n_neighbors": ("sum", "n_signals"),
    "first_t": ("min", "first_t"),
    "last_t": ("max", "last_t"),
}


def signal_tolerances(
    position: float = POSITION_TOLERANCE, frequency: float = FREQUENCY_TOLERANCE
) -> Mapping[str, float]:
    """Return the per-coordinate tolerances for matching two detections of the same source."""
    return MappingProxyType(
        {"ascension": position, "declination": position, "frequency": frequency}
    )


TOLERANCES = signal_tolerances()


def anchor_times(pairs: DataFrame) -> DataFrame:
    """Project matched pairs to the first detection's id and coordinates and the second's id and time."""
    return pairs.selectExpr(
        "signal_id", "match_signal_id AS match_id", *SITE_COLUMNS, "match_t"
    )


def time_span(summaries: DataFrame) -> DataFrame:
    """Add ``time_span``, the time from ``first_t`` to ``last_t``. It is a duration, not a pulse period."""
    return summaries.selectExpr("*", "last_t - first_t AS time_span")


def neighbor_counts(
    signals: DataFrame, tolerances: Tolerances = TOLERANCES
) -> DataFrame:
    """Return one row per distinct site, with the count and time span of its matching detections.

    ``n_neighbors`` counts each matching detection once. ``n_blips`` counts ordered pairs, so it
    equals ``n_neighbors`` times the site's own ``n_signals``.
    """
    return _site_counts(_build_site_join(signals, tolerances), tolerances)


def count_matches(
    probes: DataFrame, signals: DataFrame, tolerances: Tolerances = TOLERANCES
) -> DataFrame:
    """Add ``n_neighbors``, ``first_t`` and ``last_t`` to each probe, aggregated over its matching signals."""
    points = signals.selectExpr(
        *tolerances, "1L AS n_signals", "t AS first_t", "t AS last_t"
    )
    return CellJoin(probes, points, tolerances).summary(_SITE_MEASURES)


def top_sources(counts: DataFrame, k: int = 1, by: str = "n_blips") -> DataFrame:
    """Return the top ``k`` sites ranked by count. Ties are broken by lowest coordinates."""
    return get_top_k(counts, [F.desc(by), *SITE_COLUMNS], k)


def densest_source(
    signals: DataFrame, tolerances: Tolerances = TOLERANCES
) -> DataFrame:
    """Return the site with the highest ``n_blips`` as a single row, or no rows if ``signals`` is empty."""
    return top_sources(neighbor_counts(signals, tolerances)).drop("rank_no")


def source_detections(
    signals: DataFrame,
    counts: DataFrame,
    tolerances: Tolerances = TOLERANCES,
    k: int = 1,
) -> DataFrame:
    """Join signals to the matching top ``k`` sites in ``counts``, whose coordinates are renamed to ``source_*``.

    Only those ``k`` rows are broadcast, so the signals are not shuffled.
    """
    bands = as_bands(tolerances)
    sources = explode_probe_cells(top_sources(counts, k), bands).withColumnsRenamed(
        {axis: f"source_{axis}" for axis in bands}
    )
    join_condition = (point_cell_key(bands) == F.col("_cell")) & within_tolerance(
        "source_", "", bands
    )
    return signals.join(F.broadcast(sources), join_condition).drop("_visit", "_cell")


def detection_times(detections: DataFrame) -> DataFrame:
    """Return the blip times of each source in :func:`source_detections`, one row per distinct time.

    Times are returned as rows rather than an array because their number is unbounded for a bright source.
    """
    site_cols = [F.col(f"source_{axis}").alias(axis) for axis in SITE_COLUMNS]
    return detections.groupBy("t", *site_cols, "n_blips", "time_span").agg(
        F.sum("n_signals").alias("blips_at_t")
    )


def daily_densest_source(
    signals: DataFrame, tolerances: Tolerances = TOLERANCES
) -> DataFrame:
    """Return the densest site for each calendar date of ``received_at``, counting only that date's signals."""
    # Treat the day number as an extra axis, with a tolerance small enough that only equal days match.
    dated_signals = signals.selectExpr(
        "*", "double(unix_date(date(received_at))) AS day_no"
    )
    counts = neighbor_counts(dated_signals, {**tolerances, "day_no": 0.25})
    return _densest_site_per_key(
        counts.selectExpr("*", "date_from_unix_date(int(day_no)) AS received_on"),
        "received_on",
    )


def tolerance_sweep(signals: DataFrame, tolerances: Sequence[float]) -> DataFrame:
    """Return the densest site and the number of matching pairs at each tolerance ``tol``.

    All tolerances reuse the grid cells of the largest one, so the sites are shuffled only once.
    """
    max_tolerance = max(tolerances)
    join = _build_site_join(signals, signal_tolerances(max_tolerance, max_tolerance))
    counts = (
        _site_counts(join, signal_tolerances(tol, tol)).withColumn(
            "tol", F.lit(float(tol))
        )
        for tol in sorted(set(tolerances))
    )
    return _densest_site_per_key(reduce(DataFrame.unionByName, counts), "tol")


def source_peaks(signals: DataFrame, tolerances: Tolerances = TOLERANCES) -> DataFrame:
    """Return the repeating signals whose neighbour count is a local maximum. Ties are broken by lowest id."""
    signals = materialize(signals.select("signal_id", *tolerances, "t"))
    repeating = materialize(
        count_matches(signals.drop("t"), signals, tolerances).filter("n_neighbors >= 2")
    )
    candidates = repeating.selectExpr(
        *tolerances, "struct(-n_neighbors AS fewer, signal_id) AS standing"
    )
    best_matches = CellJoin(repeating, candidates, tolerances).summary(
        {"best": ("min", "standing")}
    )
    return time_span(best_matches.filter("best.signal_id = signal_id").drop("best"))


def source_significance(
    peaks: DataFrame,
    signals: DataFrame,
    tolerances: Mapping[str, float] = TOLERANCES,
    background_factor: float = 5.0,
) -> DataFrame:
    """Add the significance of each peak from :func:`source_peaks` relative to its local background.

    ``n_background`` counts the non-matching detections in a box ``background_factor`` times as wide, and
    ``n_expected`` scales that to the peak's own box. ``signal_to_noise`` is the excess divided by its
    Poisson error.
    """
    if background_factor <= 1:
        raise ValueError("The background box must be wider than the tolerances.")
    background_tolerances = {
        axis: background_factor * tolerance for axis, tolerance in tolerances.items()
    }
    volume_ratio = double_sql(1 / (background_factor ** len(tolerances) - 1))
    return (
        CellJoin(
            materialize(peaks),
            signals.selectExpr(*tolerances, "1L AS n_signals"),
            background_tolerances,
        )
        .summary({"n_around": ("sum", "n_signals")})
        .selectExpr(*peaks.columns, "n_around - n_neighbors AS n_background")
        .selectExpr("*", f"{volume_ratio} * n_background AS n_expected")
        .selectExpr(
            "*",
            f"(n_neighbors - n_expected) / sqrt(n_neighbors + {volume_ratio} * n_expected) AS signal_to_noise",
        )
    )


def flag_isolated(signals: DataFrame, tolerances: Tolerances = TOLERANCES) -> DataFrame:
    """Add ``is_isolated``, which is true for a signal that matches only itself."""
    signals = materialize(signals)
    return count_matches(signals, signals, tolerances).selectExpr(
        *signals.columns, "n_neighbors = 1 AS is_isolated"
    )


def cross_match(
    detections: DataFrame, archive: DataFrame, tolerances: Tolerances = TOLERANCES
) -> DataFrame:
    """Add each detection's ``n_matches`` in the archive, and the id and separation of its nearest match."""
    sites = archive.groupBy(*tolerances).agg(
        F.expr("min(signal_id) AS signal_id"), F.expr("count(*) AS n_signals")
    )
    join = CellJoin(materialize(detections), materialize(sites), tolerances)
    return join.summary_with_nearest({"n_matches": ("sum", "n_signals")}, "signal_id")


def _build_site_join(signals: DataFrame, tolerances: Tolerances) -> CellJoin:
    sites = materialize(
        signals.groupBy(*tolerances).agg(
            F.expr("count(*) AS n_signals"),
            F.expr("min(t) AS first_t"),
            F.expr("max(t) AS last_t"),
        )
    )
    return CellJoin(sites.drop("first_t", "last_t"), sites, tolerances)


def _site_counts(join: CellJoin, tolerances: Tolerances) -> DataFrame:
    counts = join.summary(_SITE_MEASURES, within=tolerances)
    return time_span(
        counts.selectExpr(
            *tolerances,
            "n_signals",
            "n_neighbors",
            "n_signals * n_neighbors AS n_blips",
            "first_t",
            "last_t",
        )
    )


def _densest_site_per_key(counts: DataFrame, key: str) -> DataFrame:
    densest_site = F.expr(
        f"min(struct(-n_blips AS fewer, {', '.join(SITE_COLUMNS)}, n_blips, time_span)) AS best"
    )
    return (
        counts.groupBy(key)
        .agg(F.sum("n_blips").alias("n_pairs"), densest_site)
        .select(key, "n_pairs", "best.*")
        .drop("fewer")
    )
