-- uses: distinct_log_rows
SELECT process, stripped_id AS material_id, unit_name, measured_dt, st_time, end_time, eqp_id, log_num,
    temp_c, conc_gl, speed_mmin, flow_lmin, press_mpa, vacuum_hpa, current_a, volt_v, ph, scale_ppm, dose_mj,
    humid_pct, spare, alarm_text
FROM distinct_log_rows
WHERE stripped_id IN (SELECT material_id FROM requested_panels)
