-- uses: log_rows
WITH visits AS (
    SELECT panel AS material_id, process,
        first(eqp_id ORDER BY st_time, eqp_id NULLS LAST) AS eqp_id,
        count(DISTINCT eqp_id) AS n_machines,
        min(st_time) AS first_start,
        max(end_time) AS last_end
    FROM log_rows
    WHERE panel IS NOT NULL AND st_time IS NOT NULL
    GROUP BY panel, process
)
SELECT material_id, process, (row_number() OVER route)::INT AS step_no, eqp_id, n_machines, first_start, last_end,
    lag(process) OVER route AS previous_process,
    date_diff('microsecond', lag(last_end) OVER route, first_start) / 1e6 AS transfer_seconds
FROM visits
WINDOW route AS (PARTITION BY material_id ORDER BY first_start, process)
