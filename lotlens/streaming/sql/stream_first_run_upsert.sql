-- uses: first_run_per_unit
SELECT material_id, unit, measured_dt, st_time, end_time, eqp_id,
    conc_gl, temp_c, speed_mmin, flow_lmin, spare, alarm_text
FROM first_run_per_unit
WHERE process = 'desmear'
