-- uses: first_run_per_unit, capability_from_files
-- The filled cells of the wide tables, by unit and log column.
WITH runs AS (
    SELECT * EXCLUDE (n_runs), unit AS unit_name
    FROM first_run_per_unit
    WHERE material_id IN (SELECT material_id FROM capability_from_files)
        AND material_id IN (SELECT material_id FROM requested_panels)
)
SELECT process, material_id, unit, source_column, num_value
FROM runs UNPIVOT (num_value FOR source_column IN (
    temp_c, conc_gl, speed_mmin, flow_lmin, press_mpa, vacuum_hpa, current_a, volt_v, ph, scale_ppm, dose_mj,
    humid_pct, spare
))
UNION ALL BY NAME
SELECT process, material_id, unit, source_column, time_value
FROM runs UNPIVOT (time_value FOR source_column IN (measured_dt, st_time, end_time))
UNION ALL BY NAME
SELECT process, material_id, unit, source_column, text_value
FROM runs UNPIVOT (text_value FOR source_column IN (unit_name, eqp_id, alarm_text))
