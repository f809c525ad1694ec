-- uses: first_run_per_unit
WITH runs AS (
    SELECT material_id, unit, st_time, end_time, eqp_id, conc_gl, temp_c, speed_mmin, flow_lmin
    FROM first_run_per_unit
    WHERE process = 'desmear'
)
SELECT material_id,
    max(COLUMNS('^(st_time|end_time|eqp_id|conc_gl|temp_c|speed_mmin|flow_lmin)$'))
        FILTER (unit = 'SWELL_1') AS "\1_swell_1",
    max(COLUMNS('^(st_time|end_time|eqp_id|conc_gl|temp_c|speed_mmin|flow_lmin)$'))
        FILTER (unit = 'ETCH_1') AS "\1_etch_1",
    max(COLUMNS('^(st_time|end_time|eqp_id|conc_gl|temp_c|speed_mmin|flow_lmin)$'))
        FILTER (unit = 'ETCH_2') AS "\1_etch_2",
    max(COLUMNS('^(st_time|end_time|eqp_id|conc_gl|temp_c|speed_mmin|flow_lmin)$'))
        FILTER (unit = 'ETCH_3') AS "\1_etch_3",
    max(COLUMNS('^(st_time|end_time|eqp_id|conc_gl|temp_c|speed_mmin|flow_lmin)$'))
        FILTER (unit = 'NEUT_1') AS "\1_neut_1",
    count(*) FILTER (unit NOT IN ('SWELL_1', 'ETCH_1', 'ETCH_2', 'ETCH_3', 'NEUT_1')) AS other_units
FROM (SELECT DISTINCT material_id FROM requested_panels) LEFT JOIN runs USING (material_id)
GROUP BY material_id
