-- uses: log_rows, distinct_log_rows
WITH sources AS (
    SELECT 'lamination' AS process, column_name, row_number() OVER ()::INT AS source_position
    FROM (DESCRIBE log_lamination)
    UNION ALL
    SELECT 'precure', column_name, row_number() OVER ()::INT FROM (DESCRIBE log_precure)
    UNION ALL
    SELECT 'desmear', column_name, row_number() OVER ()::INT FROM (DESCRIBE log_desmear)
    UNION ALL
    SELECT 'electroless', column_name, row_number() OVER ()::INT FROM (DESCRIBE log_electroless)
    UNION ALL
    SELECT 'circuit', column_name, row_number() OVER ()::INT FROM (DESCRIBE log_circuit)
    UNION ALL
    SELECT 'plating', column_name, row_number() OVER ()::INT FROM (DESCRIBE log_plating)
    UNION ALL
    SELECT 'strip', column_name, row_number() OVER ()::INT FROM (DESCRIBE log_strip)
), filled AS (
    UNPIVOT (SELECT process, count(COLUMNS(* EXCLUDE (process))) FROM log_rows GROUP BY process)
    ON COLUMNS(* EXCLUDE (process)) INTO NAME column_name VALUE in_all
), filled_kept AS (
    UNPIVOT (
        SELECT process, count(COLUMNS(* EXCLUDE (process)))
        FROM distinct_log_rows
        WHERE stripped_id IN (SELECT material_id FROM requested_panels)
        GROUP BY process
    )
    ON COLUMNS(* EXCLUDE (process)) INTO NAME column_name VALUE in_kept
), classified AS (
    SELECT sources.*, coalesce(in_all, 0) AS n_filled, coalesce(in_kept, 0) AS n_filled_kept,
        list_position(['material_id', 'unit_name', 'measured_dt', 'st_time', 'end_time', 'eqp_id'], column_name)
            AS leading_position,
        CASE
            WHEN leading_position IS NOT NULL THEN 'leading'
            WHEN column_name IN ('unit_num', 'parts_num', 'recipe_code', 'pn', 'jn', 'openo', 'lotno', 'lot_num')
                THEN 'dropped'
            WHEN n_filled_kept = 0 THEN 'empty'
            ELSE 'kept'
        END AS fate
    FROM sources LEFT JOIN filled USING (process, column_name) LEFT JOIN filled_kept USING (process, column_name)
)
SELECT * EXCLUDE (leading_position),
    if(
        fate = 'kept',
        6 + count(*) FILTER (fate = 'kept') OVER (PARTITION BY process ORDER BY source_position),
        leading_position
    )::INT AS output_position
FROM classified
