-- uses: wide_cells, capability_from_files
WITH spine AS (
    SELECT unnest(['lamination', 'precure', 'desmear', 'electroless', 'circuit', 'plating', 'strip']) AS process,
        material_id
    FROM (SELECT DISTINCT material_id FROM capability_from_files)
)
SELECT process, material_id, source_column || '_' || unit AS column_name, num_value, time_value, text_value
FROM spine LEFT JOIN wide_cells USING (process, material_id)
