"""Reference SQL for the train/validation split and the queries that score with stored networks."""

from starsieve.plans.common_sql import repeat_template, is_finite_vector

TAIL_SPLIT = f"""
SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS row_pos,
       row_number() OVER (ORDER BY row_id) > (99 * count(*) OVER ()) // 100 AS is_validation
FROM (SELECT DISTINCT row_id FROM orbit_samples
      WHERE {is_finite_vector("features", 3)} AND {is_finite_vector("targets", 4)})
"""


def build_scoring_ctes(network_pattern: str) -> str:
    """Build the CTEs ending in ``scored``, which holds each row's predictions ``p`` and errors ``e``."""
    return f"""
WITH RECURSIVE samples AS (
    SELECT DISTINCT ON (row_id) * FROM orbit_samples
), names AS (
    SELECT network, max(layer_no) AS layer_no FROM network_units WHERE network LIKE '{network_pattern}' GROUP BY network
), outputs AS (
    SELECT network, row_id, 0::BIGINT AS layer_no, features AS p FROM samples, names
    WHERE {is_finite_vector("features", 3)}
    UNION ALL
    SELECT o.network, o.row_id, u.layer_no,
           list(greatest(bias + list_dot_product(weights, p), if(activation = 'relu', 0, '-inf'::DOUBLE))
                ORDER BY unit_no)
    FROM outputs o JOIN network_units u ON u.network = o.network AND u.layer_no = o.layer_no + 1
    GROUP BY ALL
), scored AS (
    SELECT network, row_id, features, p,
           CASE WHEN p IS NOT NULL AND {is_finite_vector("targets", 4)} THEN [{repeat_template("p[#] - targets[#]", 4)}] END AS e,
           list_avg([x * x FOR x IN e]) AS mse, list_avg([abs(x) FOR x IN e]) AS mae
    FROM (FROM samples, names) LEFT JOIN outputs USING (network, row_id, layer_no)
)"""


PREDICTIONS = f"{build_scoring_ctes('%')} SELECT network, row_id, {repeat_template('p[#] AS p#', 4)} FROM scored"

ERRORS_BY_SPLIT = f"""{build_scoring_ctes("%")}
SELECT network, is_validation, count(*) AS n_rows, avg(mse) AS mse, avg(mae) AS mae
FROM scored JOIN ({TAIL_SPLIT}) USING (row_id) GROUP BY ALL
"""

ERRORS_BY_TIME = f"""{build_scoring_ctes("deep")}
SELECT floor(features[3] * 4) / 4 AS time_from, output_no::INT AS output_no, count(*) AS n_rows,
       avg(miss) AS mean_error, avg(abs(miss)) AS mae, avg(miss * miss) AS mse
FROM (SELECT features, unnest(range(1, 5)) AS output_no, unnest(e) AS miss FROM scored WHERE e IS NOT NULL)
GROUP BY ALL
"""

WORST_ROWS = f"""{build_scoring_ctes("deep")}
SELECT (row_number() OVER (ORDER BY mse DESC, row_id))::INT AS rank_no, row_id, mse, mae
FROM scored WHERE e IS NOT NULL QUALIFY rank_no <= 100
"""
