-- uses: distinct_log_rows
-- Inside a list, nulls sort last.
SELECT process, panel AS material_id, unit, measured_dt, st_time, end_time, eqp_id,
    temp_c, conc_gl, speed_mmin, flow_lmin, press_mpa, vacuum_hpa, current_a, volt_v, ph, scale_ppm, dose_mj,
    humid_pct, spare, alarm_text,
    count(*) OVER (PARTITION BY process, panel, unit) AS n_runs
FROM distinct_log_rows
WHERE panel IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY process, panel, unit
    ORDER BY st_time NULLS LAST, end_time NULLS LAST, measured_dt NULLS LAST, eqp_id NULLS LAST,
        CASE process
            WHEN 'lamination' THEN [press_mpa, temp_c, vacuum_hpa, spare]
            WHEN 'precure' THEN [temp_c, humid_pct]
            WHEN 'desmear' THEN [conc_gl, temp_c, speed_mmin, flow_lmin, spare]
            WHEN 'electroless' THEN [ph, temp_c, conc_gl]
            WHEN 'circuit' THEN [scale_ppm, dose_mj, temp_c]
            WHEN 'plating' THEN [current_a, volt_v, temp_c, flow_lmin, conc_gl]
            WHEN 'strip' THEN [press_mpa, temp_c, speed_mmin]
        END,
        alarm_text NULLS LAST
)
