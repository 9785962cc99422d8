"""Reference SQL for the signal queries. These compare all pairs, so they are only suitable for small tables."""

from starsieve.plans.files_sql import PARSED_SIGNAL_LINES

_SITE_COLUMNS = "ascension, declination, frequency"
_DENSITY_ORDER = f"n_blips DESC, {_SITE_COLUMNS}"

ARCHIVE = """
signals AS (
    SELECT DISTINCT signal_id, ascension, declination, frequency, CASE WHEN isfinite(t) THEN t END AS t, received_at
    FROM radio_signals WHERE isfinite(ascension) AND isfinite(declination) AND isfinite(frequency)
)"""


def match_condition(tolerance: str = "0.2::DOUBLE") -> str:
    """Build the join condition that matches rows ``a`` and ``b`` within ``tolerance`` on every axis."""
    return " AND ".join(
        f"abs(a.{axis} - b.{axis}) < {tolerance}" for axis in _SITE_COLUMNS.split(", ")
    )


def _site_counts(
    relation: str = "signals",
    extra_group_key: str = "",
    join_condition: str = match_condition(),
) -> str:
    return f"""
counts AS (
    SELECT a.*, count(*) AS n_neighbors, sum(a.n_signals)::BIGINT AS n_blips,
           min(b.t) AS first_t, max(b.t) AS last_t, max(b.t) - min(b.t) AS time_span
    FROM (SELECT {extra_group_key} {_SITE_COLUMNS}, count(*) AS n_signals FROM {relation} GROUP BY ALL) a
    JOIN signals b ON {join_condition}
    GROUP BY ALL
), winner AS (
    SELECT * FROM counts ORDER BY {_DENSITY_ORDER} LIMIT 1
)"""


_COUNTS = f"WITH {ARCHIVE}, {_site_counts()}"

NEIGHBOR_COUNTS = f"{_COUNTS} SELECT * FROM counts"

DENSEST_SOURCE = (
    f"{_COUNTS} SELECT {_SITE_COLUMNS}, n_blips, first_t, last_t, time_span FROM winner"
)

TOP_SOURCES = f"""{_COUNTS}
SELECT (row_number() OVER (ORDER BY n_neighbors DESC, {_SITE_COLUMNS}))::INT AS rank_no, {_SITE_COLUMNS}, n_neighbors, time_span
FROM counts QUALIFY rank_no <= 100
"""

SOURCE_DETECTIONS = f"""{_COUNTS}
SELECT b.signal_id, b.t, a.ascension AS source_ascension, a.declination AS source_declination,
       a.frequency AS source_frequency, a.n_blips, a.time_span
FROM winner a JOIN signals b ON {match_condition()}
"""

BLIP_TIMES_FROM_FILES = f"""
WITH signals AS (SELECT * FROM ({PARSED_SIGNAL_LINES}) WHERE status = 'ok'), {_site_counts()}
SELECT b.t, a.ascension, a.declination, a.frequency, a.n_blips, a.time_span, sum(a.n_signals)::BIGINT AS blips_at_t
FROM winner a JOIN signals b ON {match_condition()}
GROUP BY ALL
"""

MATCHING_PAIRS = f"""
WITH {ARCHIVE}
SELECT a.signal_id, b.signal_id AS match_id, a.ascension, a.declination, a.frequency, b.t AS match_t
FROM signals a JOIN signals b ON {match_condition()}
"""

_PER_SIGNAL = f"""
WITH {ARCHIVE}, counted AS (
    SELECT a.*, count(*) AS n_neighbors, min(b.t) AS first_t, max(b.t) AS last_t, max(b.received_at) AS last_arrival
    FROM signals a JOIN signals b ON {match_condition()}
    GROUP BY ALL
)"""

SOURCE_PEAKS = f"""{_PER_SIGNAL}
SELECT signal_id, {_SITE_COLUMNS}, n_neighbors, last_t - first_t AS time_span
FROM counted a
WHERE n_neighbors >= 2 AND NOT EXISTS (
    FROM counted b WHERE {match_condition()} AND (-b.n_neighbors, b.signal_id) < (-a.n_neighbors, a.signal_id))
"""

PEAK_SIGNIFICANCE = f"""
WITH {ARCHIVE}, peaks AS (
    SELECT a.* EXCLUDE (time_span), count(*) FILTER (NOT ({match_condition()})) AS n_background
    FROM ({SOURCE_PEAKS}) a JOIN signals b ON {match_condition("1")}
    GROUP BY ALL
)
SELECT *, n_background / 124 AS n_expected,
       (n_neighbors - n_expected) / sqrt(n_neighbors + n_background / 124 / 124) AS signal_to_noise
FROM peaks
"""

ISOLATED_SIGNALS = f"{_PER_SIGNAL} SELECT signal_id, {_SITE_COLUMNS}, t FROM counted WHERE n_neighbors = 1"

MERGED_COUNTS = f"""{_PER_SIGNAL}
SELECT signal_id, n_neighbors, first_t, last_t,
       CASE WHEN received_at >= '2025-03-25' THEN 'inserted'
            WHEN last_arrival >= '2025-03-25' THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM counted
"""

PULSE_PERIODS = f"""
WITH times AS (
    SELECT DISTINCT {_SITE_COLUMNS}, match_t FROM ({MATCHING_PAIRS}) WHERE match_t IS NOT NULL
), gaps AS (
    SELECT *, match_t - lag(match_t) OVER (PARTITION BY {_SITE_COLUMNS} ORDER BY match_t) AS gap FROM times
)
SELECT {_SITE_COLUMNS}, count(*) AS n_times, median(gap) AS pulse_period, min(gap) AS min_gap
FROM gaps GROUP BY ALL HAVING count(*) >= 3
"""

LINKED_SOURCES = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT signal_id, match_id FROM ({MATCHING_PAIRS})
), reached AS (
    SELECT signal_id AS origin, signal_id FROM links GROUP BY signal_id HAVING signal_id = min(match_id)
    UNION
    SELECT origin, match_id FROM reached JOIN links USING (signal_id)
)
SELECT signal_id, min(origin) AS source_id, count(*) OVER (PARTITION BY min(origin)) AS source_size
FROM reached GROUP BY signal_id
"""

SOURCE_DRIFT = f"""
WITH {ARCHIVE}
SELECT source_id, source_size, min(frequency) AS lowest_frequency, max(frequency) AS highest_frequency,
       min(t) AS first_t, max(t) AS last_t, CASE WHEN first_t < last_t THEN regr_slope(frequency, t) END AS drift_rate
FROM signals JOIN ({LINKED_SOURCES}) USING (signal_id)
WHERE source_size > 1
GROUP BY source_id, source_size
"""

ARCHIVE_MATCHES = f"""
WITH {ARCHIVE}, pairs AS (
    SELECT a.file_id, a.line_no, b.signal_id,
           greatest(abs(a.ascension - b.ascension), abs(a.declination - b.declination),
                    abs(a.frequency - b.frequency)) AS gap
    FROM ({PARSED_SIGNAL_LINES}) a LEFT JOIN signals b ON {match_condition()}
    WHERE a.status = 'ok'
)
SELECT file_id, line_no, count(signal_id) AS n_matches,
       first(signal_id ORDER BY gap, signal_id) AS nearest_id, min(gap) AS separation
FROM pairs GROUP BY ALL
"""

_SIGNALS_BY_TOLERANCE = (
    "(SELECT *, unnest([0.05, 0.1, 0.2, 0.4]::DOUBLE[]) AS tol FROM signals)"
)

DENSEST_SOURCE_BY_TOLERANCE = f"""
WITH {ARCHIVE}, {_site_counts(_SIGNALS_BY_TOLERANCE, "tol,", match_condition("a.tol"))}
SELECT tol, (sum(n_blips) OVER (PARTITION BY tol))::BIGINT AS n_pairs, {_SITE_COLUMNS}, n_blips, time_span
FROM counts QUALIFY row_number() OVER (PARTITION BY tol ORDER BY {_DENSITY_ORDER}) = 1
"""

_SAME_DAY_MATCH = f"a.received_on = b.received_at::DATE AND {match_condition()}"

DENSEST_SOURCE_BY_DAY = f"""
WITH {ARCHIVE}, {_site_counts("signals", "received_at::DATE AS received_on,", _SAME_DAY_MATCH)}
SELECT received_on, {_SITE_COLUMNS}, n_blips, time_span
FROM counts QUALIFY row_number() OVER (PARTITION BY received_on ORDER BY {_DENSITY_ORDER}) = 1
"""

CHANNEL_INTERFERENCE = f"""
WITH {ARCHIVE}, placed AS (SELECT *, floor(5 * frequency) AS channel FROM signals),
channels AS (
    SELECT channel, count(DISTINCT (floor(ascension) + 0, floor(declination) + 0)) AS n_patches FROM placed GROUP BY 1
), usual AS (
    SELECT a.channel, a.n_patches,
           greatest(list_median(list_resize(list(b.n_patches), 101, 0)), 1)::BIGINT AS usual_patches
    FROM channels a JOIN channels b ON a.channel = b.channel OR abs(a.channel - b.channel) <= 50
    GROUP BY ALL
)
SELECT signal_id, frequency, n_patches, usual_patches, n_patches >= 10 * usual_patches AS is_interference
FROM placed JOIN usual USING (channel)
"""

PULSAR_TIMING = f"""
WITH RECURSIVE {ARCHIVE}, timed AS (FROM signals WHERE t IS NOT NULL),
links AS MATERIALIZED (SELECT a.signal_id, b.signal_id AS match_id FROM timed a JOIN timed b ON {match_condition()}),
reached AS (
    SELECT signal_id AS origin, signal_id FROM links GROUP BY signal_id HAVING signal_id = min(match_id)
    UNION
    SELECT origin, match_id FROM reached JOIN links USING (signal_id)
), members AS (
    SELECT min(origin) AS source_id, t FROM reached JOIN timed USING (signal_id) GROUP BY signal_id, t
), gaps AS (
    SELECT source_id, t, count(*) AS n_signals, t - lag(t) OVER (PARTITION BY source_id ORDER BY t) AS gap
    FROM members GROUP BY source_id, t
), spans AS (
    SELECT *, coalesce(floor(gap / quantile_disc(gap, 0.5) OVER (PARTITION BY source_id) + 0.5), 0) AS turns FROM gaps
), counted AS (
    SELECT *, count_if(turns > 100) OVER so_far AS sitting, sum(if(turns > 100, 0, turns)) OVER so_far AS turn
    FROM spans WINDOW so_far AS (PARTITION BY source_id ORDER BY t)
), elapsed AS (
    SELECT *, t - min(t) OVER (PARTITION BY source_id, sitting) AS since FROM counted
), centred AS (
    SELECT *, turn - avg(turn) OVER own AS x, since - avg(since) OVER own AS y
    FROM elapsed WINDOW own AS (PARTITION BY source_id, sitting)
), fitted AS (
    SELECT *, sum(x * y) OVER own / sum(x * x) OVER own AS period FROM centred WINDOW own AS (PARTITION BY source_id)
)
SELECT source_id, sum(n_signals)::BIGINT AS n_signals, count(*) AS n_times, count(DISTINCT sitting) AS n_sittings,
       period, sqrt(avg((y - period * x) ** 2)) AS residual_rms, residual_rms < 0.01 * period AS is_pulsar
FROM fitted GROUP BY source_id, period HAVING n_times >= 5
"""
