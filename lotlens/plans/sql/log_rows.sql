-- All rows of all logs, with finite readings, the panel and the unit. material_id stays as logged.
WITH stacked AS (
    SELECT 'lamination' AS process, * FROM log_lamination
    UNION ALL BY NAME SELECT 'precure' AS process, * FROM log_precure
    UNION ALL BY NAME SELECT 'desmear' AS process, * FROM log_desmear
    UNION ALL BY NAME SELECT 'electroless' AS process, * FROM log_electroless
    UNION ALL BY NAME SELECT 'circuit' AS process, * FROM log_circuit
    UNION ALL BY NAME SELECT 'plating' AS process, * FROM log_plating
    UNION ALL BY NAME SELECT 'strip' AS process, * FROM log_strip
)
SELECT
    * REPLACE (
        if(isfinite(temp_c), temp_c, NULL) AS temp_c,
        if(isfinite(conc_gl), conc_gl, NULL) AS conc_gl,
        if(isfinite(speed_mmin), speed_mmin, NULL) AS speed_mmin,
        if(isfinite(flow_lmin), flow_lmin, NULL) AS flow_lmin,
        if(isfinite(press_mpa), press_mpa, NULL) AS press_mpa,
        if(isfinite(vacuum_hpa), vacuum_hpa, NULL) AS vacuum_hpa,
        if(isfinite(current_a), current_a, NULL) AS current_a,
        if(isfinite(volt_v), volt_v, NULL) AS volt_v,
        if(isfinite(ph), ph, NULL) AS ph,
        if(isfinite(scale_ppm), scale_ppm, NULL) AS scale_ppm,
        if(isfinite(dose_mj), dose_mj, NULL) AS dose_mj,
        if(isfinite(humid_pct), humid_pct, NULL) AS humid_pct,
        if(isfinite(spare), spare, NULL) AS spare
    ),
    regexp_replace(material_id, '^[\t-\r\x1c-\x1f\x85\pZ]+|[\t-\r\x1c-\x1f\x85\pZ]+$', '', 'g') AS stripped_id,
    nullif(stripped_id, '') AS panel,
    coalesce(unit_name, 'nan') || if(process = 'precure', '', '_' || coalesce(log_num::VARCHAR, 'nan')) AS unit
FROM stacked
