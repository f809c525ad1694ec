-- uses: distinct_log_rows
WITH gaps AS (
    SELECT eqp_id, st_time, scale_ppm,
        st_time > lag(st_time) OVER (PARTITION BY eqp_id ORDER BY st_time) + INTERVAL 30 MINUTES AS opens
    FROM distinct_log_rows
    WHERE process = 'circuit' AND eqp_id IS NOT NULL AND st_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY eqp_id ORDER BY st_time) AS session_no FROM gaps
)
SELECT eqp_id, min(st_time) AS first_start, max(st_time) AS last_start, count(*) AS n_runs,
    avg(scale_ppm) AS mean_scale_ppm
FROM numbered
GROUP BY eqp_id, session_no
