-- uses: distinct_log_rows
SELECT process, eqp_id, recipe_code, unit, sensor, panel AS material_id, st_time, reading,
    count(*) OVER baseline AS baseline_n,
    avg(reading) OVER baseline AS baseline_mean,
    (reading - baseline_mean) / stddev_samp(reading) OVER baseline AS z_score
FROM distinct_log_rows UNPIVOT (reading FOR sensor IN (
    temp_c, conc_gl, speed_mmin, flow_lmin, press_mpa, vacuum_hpa, current_a, volt_v, ph, scale_ppm, dose_mj,
    humid_pct, spare
))
WHERE eqp_id IS NOT NULL AND st_time IS NOT NULL
WINDOW baseline AS (
    PARTITION BY process, eqp_id, recipe_code, unit, sensor ORDER BY st_time
    RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
QUALIFY baseline_n >= 10 AND min(reading) OVER baseline < max(reading) OVER baseline AND abs(z_score) > 3.000001
