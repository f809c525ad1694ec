-- uses: distinct_log_rows
-- The points that sensor_change_points cuts into segments.
WITH readings AS (
    SELECT process, eqp_id, unit, sensor, st_time::DATE AS day,
        reading - avg(reading) OVER (PARTITION BY process, eqp_id, unit, sensor, recipe_code) AS difference
    FROM distinct_log_rows UNPIVOT (reading FOR sensor IN (
        temp_c, conc_gl, speed_mmin, flow_lmin, press_mpa, vacuum_hpa, current_a, volt_v, ph, scale_ppm, dose_mj,
        humid_pct, spare
    ))
    WHERE eqp_id IS NOT NULL AND recipe_code IS NOT NULL AND st_time IS NOT NULL
)
SELECT process, eqp_id, unit, sensor, day, avg(difference) AS "offset"
FROM readings
GROUP BY ALL
