-- uses: log_rows
SELECT rank() OVER (ORDER BY st_time NULLS LAST) AS time_rank,
    process, stripped_id AS material_id, eqp_id, recipe_code, unit_name, log_num, st_time, end_time,
    temp_c, conc_gl, speed_mmin, flow_lmin, press_mpa, vacuum_hpa, current_a, volt_v, ph, scale_ppm, dose_mj,
    humid_pct, spare
FROM log_rows
