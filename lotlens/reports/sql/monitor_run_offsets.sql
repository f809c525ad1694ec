-- uses: distinct_log_rows
WITH runs AS (
    SELECT panel AS material_id, eqp_id, unit, st_time, temp_c
    FROM distinct_log_rows
    WHERE process = 'desmear' AND panel IS NOT NULL AND eqp_id IS NOT NULL AND st_time IS NOT NULL AND temp_c IS NOT NULL
), checks AS (
    SELECT eqp_id, unit, st_time AS monitor_time, max(temp_c) AS monitor_temp_c
    FROM runs
    WHERE material_id = 'MN000000000001'
    GROUP BY ALL
)
SELECT runs.*, monitor_time, monitor_temp_c, temp_c - monitor_temp_c AS temp_offset
FROM runs
ASOF LEFT JOIN checks ON checks.eqp_id = runs.eqp_id AND checks.unit = runs.unit AND monitor_time < st_time
WHERE material_id != 'MN000000000001'
