"""Reference SQL for the object queries that do not require eigenvectors."""

from starsieve.plans.common_sql import repeat_template, is_finite_vector

MEAN_AND_VARIANCE = f"count(*) AS n_points, {repeat_template('favg(x#) AS c#')}, {repeat_template('var_samp(x#)', 6, ' + ')} AS total_variance"

OBJECT_POINTS = f"""
WITH points AS (
    SELECT DISTINCT point_id, object_id, measured_at, {repeat_template("features[#] AS x#")}
    FROM object_points WHERE object_id IS NOT NULL AND {is_finite_vector("features", 6)}
), centered AS (
    SELECT *, sqrt({repeat_template("x# * x#", 6, " + ")}) AS distance
    FROM (SELECT point_id, object_id, {repeat_template("x# - favg(x#) OVER (PARTITION BY object_id) AS x#")} FROM points)
)"""

CENTROIDS = f"{OBJECT_POINTS} SELECT object_id, count(*) AS n_points, {repeat_template('favg(x#) AS c#')} FROM points GROUP BY ALL"

AXIS_VARIANCES = f"""{OBJECT_POINTS}
SELECT object_id, axis::INT AS axis, count(*) AS n_points, var_samp(x) AS axis_variance
FROM (SELECT object_id, unnest(range(1, 7)) AS axis, unnest([{repeat_template("x#")}]) AS x FROM points)
GROUP BY ALL
"""

CENTERED_POINTS = f"{OBJECT_POINTS} SELECT * FROM centered"

RADIAL_STATS = f"""{OBJECT_POINTS}
SELECT object_id, count(*) AS n_points, avg(d) AS distance_mean, stddev_pop(d) AS distance_std,
       avg(d) FILTER (d > 0) AS radius
FROM (SELECT object_id, CASE WHEN distance < 1e-6 THEN 0 ELSE distance END AS d FROM centered)
GROUP BY object_id
"""

DISTANCE_HISTOGRAM = f"""{OBJECT_POINTS}, ranges AS (
    SELECT object_id, max(distance) - min(distance) < 1e-6 AS is_flat,
           CASE WHEN is_flat THEN min(distance) - 0.5 ELSE min(distance) END AS low,
           CASE WHEN is_flat THEN 1 ELSE max(distance) - min(distance) END / 30 AS step
    FROM centered GROUP BY object_id
), binned AS (
    SELECT object_id, point_id, CASE WHEN is_flat THEN 15 ELSE least(floor((distance - low) / step), 29) END AS bin_no
    FROM centered JOIN ranges USING (object_id)
)
SELECT object_id, bin_no::INT AS bin_no, low + step * bin_no AS bin_low, low + step * (bin_no + 1) AS bin_high,
       count(point_id) AS n_points
FROM (SELECT *, unnest(range(30)) AS bin_no FROM ranges) LEFT JOIN binned USING (object_id, bin_no)
GROUP BY ALL
"""

OUTLIER_POINTS = f"""{OBJECT_POINTS}
SELECT point_id, object_id, distance, avg(distance) OVER whole + 3 * stddev_pop(distance) OVER whole AS cutoff
FROM centered WINDOW whole AS (PARTITION BY object_id)
QUALIFY distance - cutoff > 1e-6
"""

MERGED_SUMMARIES = f"""{OBJECT_POINTS}
SELECT object_id, {MEAN_AND_VARIANCE},
       CASE count(*) FILTER (measured_at < '2025-03-25')
            WHEN 0 THEN 'inserted' WHEN count(*) THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM points GROUP BY object_id
"""
