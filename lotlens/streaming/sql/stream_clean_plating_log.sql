-- uses: extract_process_logs
SELECT material_id, unit_name, measured_dt, st_time, end_time, eqp_id, log_num,
    current_a, volt_v, temp_c, flow_lmin, conc_gl, alarm_text
FROM extract_process_logs
WHERE process = 'plating'
