-- uses: first_run_per_unit
SELECT process, material_id, unit, sensor, reading
FROM first_run_per_unit UNPIVOT (reading FOR sensor IN (
    temp_c, conc_gl, speed_mmin, flow_lmin, press_mpa, vacuum_hpa, current_a, volt_v, ph, scale_ppm, dose_mj,
    humid_pct, spare
))
