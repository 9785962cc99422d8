"""Reference SQL for the expected output of the streaming jobs once all input has been processed."""

from starsieve.plans.clusters_sql import WITHIN_TRIM_LIMITS, LABELLED_POINTS
from starsieve.plans.common_sql import repeat_template
from starsieve.plans.files_sql import PARSED_SIGNAL_LINES
from starsieve.plans.objects_sql import MEAN_AND_VARIANCE, OBJECT_POINTS
from starsieve.plans.plates_sql import CELLS, SNAPSHOT_CHANGES
from starsieve.plans.regression_sql import build_scoring_ctes
from starsieve.plans.signals_sql import ARCHIVE, DENSEST_SOURCE, match_condition

LOADED_LINES_BY_FILE = f"""
SELECT file_id, count(t) AS n_loaded, count(*) - count(t) AS n_rejected, min(t) AS first_t, max(t) AS last_t
FROM ({PARSED_SIGNAL_LINES}) GROUP BY file_id
"""

LATEST_DENSEST_SOURCE = f"SELECT * EXCLUDE (first_t, last_t) FROM ({DENSEST_SOURCE})"

REPEAT_ALERTS = f"""
WITH {ARCHIVE}
SELECT a.signal_id, a.t, count(*) AS n_forerunners, max(b.t) AS previous_t
FROM signals a JOIN signals b ON {match_condition()} AND a.t - b.t > 0 AND a.t - b.t <= 60
GROUP BY ALL
"""

DAILY_CLUSTER_COSTS = f"""{LABELLED_POINTS}
SELECT received_at::DATE AS received_on, cluster_no, count(*) AS n_points,
       count(*) FILTER (NOT {WITHIN_TRIM_LIMITS}) AS n_outliers, sum(squared) AS cost
FROM labelled WHERE center_set = 'rough_6' GROUP BY ALL
"""

DAILY_OBJECT_MOMENTS = f"""{OBJECT_POINTS}
SELECT object_id, measured_at::DATE AS measured_on, {MEAN_AND_VARIANCE}
FROM points WHERE measured_at IS NOT NULL GROUP BY ALL
"""

SCORED_ROWS = f"{build_scoring_ctes('small')} SELECT row_id, {repeat_template('p[#] AS p#', 4)}, mae FROM scored WHERE p IS NOT NULL"

LATEST_READINGS = f"""{CELLS}
SELECT plate_id, r, c, max(snapshot_no) FILTER (cells.temperature IS NOT NULL) AS snapshot_no,
       arg_max(temperature, cells.snapshot_no) AS temperature
FROM cells GROUP BY plate_id, r, c
"""

PLATE_CONVERGENCE = f"""
SELECT plate_id, count(*) AS n_snapshots, min(snapshot_no) FILTER (max_change <= 0.01::DOUBLE) AS settled_no,
       last(max_change ORDER BY snapshot_no) AS last_change
FROM (SELECT DISTINCT plate_id, snapshot_no FROM plate_cells)
LEFT JOIN ({SNAPSHOT_CHANGES}) USING (plate_id, snapshot_no)
GROUP BY plate_id
"""
