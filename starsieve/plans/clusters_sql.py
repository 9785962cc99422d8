"""Reference SQL for the queries that use stored centers and need no eigenvectors."""

from starsieve.plans.common_sql import repeat_template, is_finite_vector

WITHIN_TRIM_LIMITS = "(x1 <= 90 AND x2 <= 90 AND x3 <= 90)"

LABELLED_POINTS = f"""
WITH points AS (
    SELECT DISTINCT point_id, received_at, {repeat_template("features[#] AS x#")}
    FROM space_points WHERE {is_finite_vector("features", 6)}
), labelled AS (
    SELECT points.*, center_set, cluster_no, {repeat_template("(x# - center[#]) * (x# - center[#])", 6, " + ")} AS squared
    FROM points, center_sets
    QUALIFY row_number() OVER (PARTITION BY center_set, point_id ORDER BY squared, cluster_no) = 1
)"""

TRIMMED_POINTS = f"{LABELLED_POINTS} SELECT point_id, {repeat_template('x#')} FROM points WHERE {WITHIN_TRIM_LIMITS}"

NEAREST_CENTERS = f"""{LABELLED_POINTS}
SELECT point_id, cluster_no, sqrt(squared) AS distance, x1, x2, x3 FROM labelled WHERE center_set = 'fine_200'
"""

CLUSTER_MEMBERS = f"""{LABELLED_POINTS}
SELECT point_id, {repeat_template("x#")} FROM labelled WHERE center_set = 'rough_6' AND cluster_no = 0 AND {WITHIN_TRIM_LIMITS}
"""

COST_BY_CENTER_SET = f"""{LABELLED_POINTS}
SELECT center_set, count(DISTINCT cluster_no) AS n_centers,
       count(DISTINCT cluster_no) FILTER (point_id IS NOT NULL) AS n_used,
       count(point_id) AS n_points, coalesce(sum(squared), 0) AS cost
FROM center_sets LEFT JOIN labelled USING (center_set, cluster_no)
GROUP BY center_set
"""

TRIM_EFFECT = f"""{LABELLED_POINTS}
SELECT cluster_no, count(point_id) AS n_points, count(*) FILTER (NOT {WITHIN_TRIM_LIMITS}) AS n_outliers,
       sqrt({repeat_template(f"pow(avg(x#) - avg(x#) FILTER ({WITHIN_TRIM_LIMITS}), 2)", 6, " + ")}) AS centroid_shift,
       sqrt({repeat_template(f"pow(center[#] - avg(x#) FILTER ({WITHIN_TRIM_LIMITS}), 2)", 6, " + ")}) AS center_offset
FROM center_sets LEFT JOIN labelled USING (center_set, cluster_no)
WHERE center_set = 'rough_6'
GROUP BY cluster_no, center
"""

SILHOUETTES = f"""{LABELLED_POINTS}, clusters AS (
    SELECT center_set, cluster_no AS other_no, count(*) AS n, {repeat_template("avg(x#) AS m#")},
           {repeat_template("var_pop(x#)", 6, " + ")} AS spread
    FROM labelled GROUP BY ALL
), remoteness AS (
    SELECT *, {repeat_template("pow(x# - m#, 2)", 6, " + ")} + spread AS mean_squared
    FROM labelled JOIN clusters USING (center_set)
), scores AS (
    SELECT center_set, point_id, count(*) AS n_used,
           min(mean_squared * n / nullif(n - 1, 0)) FILTER (cluster_no = other_no) AS a,
           min(mean_squared) FILTER (cluster_no <> other_no) AS b
    FROM remoteness GROUP BY ALL
)
SELECT center_set, coalesce(max(n_used), 0) AS n_used,
       avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) FILTER (b IS NOT NULL) AS silhouette
FROM (SELECT DISTINCT center_set FROM center_sets) LEFT JOIN scores USING (center_set)
GROUP BY center_set
"""
