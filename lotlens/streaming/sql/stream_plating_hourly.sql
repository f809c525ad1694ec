-- uses: distinct_log_rows
SELECT eqp_id, date_trunc('hour', st_time) AS hour_start,
    count(*) AS n_runs,
    count(*) FILTER (alarm_text != '') AS n_alarms,
    avg(current_a) AS mean_current_a,
    min(current_a) AS min_current_a,
    max(current_a) AS max_current_a,
    avg(temp_c) AS mean_temp_c
FROM distinct_log_rows
WHERE process = 'plating' AND st_time IS NOT NULL
GROUP BY ALL
