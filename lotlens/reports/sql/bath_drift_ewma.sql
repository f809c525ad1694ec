-- uses: distinct_log_rows
WITH RECURSIVE points AS MATERIALIZED (
    SELECT eqp_id, unit, st_time, row_number() OVER (PARTITION BY eqp_id, unit ORDER BY st_time) AS point_no,
        count(*) AS n_runs, avg(ph) AS ph
    FROM distinct_log_rows
    WHERE process = 'electroless' AND eqp_id IS NOT NULL AND st_time IS NOT NULL AND ph IS NOT NULL
    GROUP BY eqp_id, unit, st_time
), smoothed AS (
    SELECT *, ph AS smoothed_ph FROM points WHERE point_no = 1
    UNION ALL
    SELECT points.*, 0.2 * points.ph + 0.8 * smoothed_ph
    FROM smoothed
    JOIN points ON points.eqp_id = smoothed.eqp_id AND points.unit = smoothed.unit
        AND points.point_no = smoothed.point_no + 1
)
SELECT * FROM smoothed
