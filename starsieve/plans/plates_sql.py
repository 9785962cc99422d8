"""Reference SQL for the non-iterative plate queries."""

CELLS = """
WITH cells AS (
    SELECT plate_id, snapshot_no, r, c, max(temperature) FILTER (isfinite(temperature)) AS temperature,
           count(*) AS n_copies
    FROM plate_cells GROUP BY ALL
)"""


def _neighbor_temperature_sql(row_offset: int, col_offset: int) -> str:
    return f"""(SELECT temperature FROM cells b
                WHERE b.plate_id = a.plate_id AND b.snapshot_no = a.snapshot_no
                  AND b.r = a.r + {row_offset} AND b.c = a.c + {col_offset})"""


_NEIGHBOR_MEANS = f"""{CELLS}, means AS (
    SELECT *, 0.25 * ({_neighbor_temperature_sql(1, 0)} + {_neighbor_temperature_sql(-1, 0)} + {_neighbor_temperature_sql(0, 1)} + {_neighbor_temperature_sql(0, -1)}) AS neighbor_mean
    FROM cells a
)"""

SMOOTHED_CELLS = f"""{_NEIGHBOR_MEANS}
SELECT plate_id, snapshot_no, r, c, temperature + neighbor_mean IS NOT NULL AS is_interior,
       CASE WHEN is_interior THEN neighbor_mean ELSE temperature END AS smoothed
FROM means
"""

HOT_SPOTS = f"""{_NEIGHBOR_MEANS}
SELECT plate_id, snapshot_no, r, c, temperature, neighbor_mean, temperature - neighbor_mean AS excess
FROM means WHERE abs(excess) > 5
"""

COVERAGE = f"""{CELLS}
SELECT plate_id, snapshot_no, min(r) AS r_min, max(r) AS r_max, min(c) AS c_min, max(c) AS c_max,
       count(*) AS n_cells, sum(n_copies - 1)::BIGINT AS n_repeats, count(*) - count(temperature) AS n_missing,
       (r_max - r_min + 1) * (c_max - c_min + 1) - n_cells AS n_absent
FROM cells GROUP BY plate_id, snapshot_no
"""

HEATMAP_TILES = f"""{CELLS}
SELECT plate_id, snapshot_no, floor(r / 8)::BIGINT AS tile_r, floor(c / 8)::BIGINT AS tile_c,
       count(temperature) AS n_known, count(*) - count(temperature) AS n_missing,
       avg(temperature) AS mean_temperature, min(temperature) AS min_temperature, max(temperature) AS max_temperature
FROM cells GROUP BY ALL
"""

SNAPSHOT_CHANGES = f"""{CELLS}, pairs AS (
    SELECT plate_id, snapshot_no, lag(snapshot_no) OVER (PARTITION BY plate_id ORDER BY snapshot_no) AS previous_no
    FROM (SELECT DISTINCT plate_id, snapshot_no FROM cells) QUALIFY previous_no IS NOT NULL
), changes AS (
    SELECT plate_id, a.snapshot_no, b.snapshot_no AS previous_no, r, c, abs(a.temperature - b.temperature) AS change
    FROM cells a JOIN cells b USING (plate_id, r, c) WHERE change IS NOT NULL
)
SELECT plate_id, snapshot_no, previous_no, count(change) AS n_compared, max(change) AS max_change,
       first(r ORDER BY change DESC, r, c) AS r, first(c ORDER BY change DESC, r, c) AS c
FROM pairs LEFT JOIN changes USING (plate_id, snapshot_no, previous_no) GROUP BY ALL
"""
