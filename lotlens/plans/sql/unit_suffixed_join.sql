-- uses: distinct_log_rows, first_run_per_unit
SELECT vacuum.material_id, vacuum.eqp_id, vacuum.st_time, vacuum.temp_c, vacuum.vacuum_hpa,
    press.eqp_id AS eqp_id_press_1, press.st_time AS st_time_press_1, press.temp_c AS temp_c_press_1, press.press_mpa
FROM first_run_per_unit AS vacuum
LEFT JOIN (FROM distinct_log_rows WHERE process = 'lamination' AND unit = 'PRESS_1') AS press
    ON press.panel = vacuum.material_id
WHERE vacuum.process = 'lamination' AND vacuum.unit = 'VAC_1'
