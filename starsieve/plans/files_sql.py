"""Reference SQL for the file loading queries."""

from starsieve.plans.common_sql import (
    WHITESPACE_FIELDS,
    repeat_template,
    is_finite_vector,
    parsed_lines,
)

PARSED_SIGNAL_LINES = f"""
SELECT file_id, line_no, status, w[1] AS ascension, w[2] AS declination, w[3] AS t, w[4] AS frequency
FROM (
    SELECT *, CASE WHEN is_blank THEN 'blank' WHEN len(v) <> 4 THEN 'field_count'
                   WHEN list_count(v) < 4 THEN 'not_number' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN v END AS w
    FROM {parsed_lines("signal_lines", WHITESPACE_FIELDS)})
"""

PARSED_POINT_LINES = f"""
SELECT file_id, line_no, status, {repeat_template("w[#] AS x#")}
FROM (
    SELECT *, CASE WHEN is_blank THEN 'blank' WHEN len(v) < 6 THEN 'field_count'
                   WHEN list_count(v[1:6]) < 6 THEN 'not_number' ELSE 'ok' END AS status,
           CASE WHEN status = 'ok' THEN v END AS w
    FROM {parsed_lines("point_lines")})
"""

_MATRIX_ROWS_CTE = f"""
WITH lines AS (
    SELECT 'features' AS side, *, {is_finite_vector("v", 3)} AS is_good FROM {parsed_lines("feature_lines")}
    UNION ALL
    SELECT 'targets' AS side, *, {is_finite_vector("v", 4)} AS is_good FROM {parsed_lines("target_lines")}
), numbered AS (
    SELECT *, row_number() OVER in_file - 1 AS row_pos, first(len(v)) OVER in_file AS width,
           count(*) OVER (PARTITION BY side, file_id) AS n_rows
    FROM lines WHERE NOT is_blank
    WINDOW in_file AS (PARTITION BY side, file_id ORDER BY line_no)
)"""

MATRIX_CELLS = f"""{_MATRIX_ROWS_CTE}
SELECT side, file_id, row_pos, col_no::INT AS col_no, v[col_no] AS cell_value
FROM (SELECT *, unnest(range(1, width + 1)) AS col_no FROM numbered WHERE len(v) <= width)
"""

TRAINING_PAIRS = f"""{_MATRIX_ROWS_CTE}
SELECT file_id, row_pos, {repeat_template("f.v[#] AS x#", 3)}, {repeat_template("t.v[#] AS y#", 4)}
FROM numbered f JOIN numbered t USING (file_id, row_pos, n_rows)
WHERE f.side = 'features' AND t.side = 'targets' AND f.is_good AND t.is_good
"""

TRAINING_FILE_COUNTS = f"""{_MATRIX_ROWS_CTE}
SELECT file_id,
       count(*) FILTER (side = 'features' AND NOT is_blank) AS n_feature_rows,
       count(*) FILTER (side = 'targets' AND NOT is_blank) AS n_target_rows,
       count(*) FILTER (side = 'features' AND NOT is_blank AND NOT is_good) AS n_bad_features,
       count(*) FILTER (side = 'targets' AND NOT is_blank AND NOT is_good) AS n_bad_targets,
       n_feature_rows = n_target_rows AS aligned
FROM lines GROUP BY file_id
"""
