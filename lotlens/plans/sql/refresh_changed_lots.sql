-- uses: panel_context
WITH touched AS (
    SELECT split_part(file_path, '/', 1) FROM measurement_files WHERE modified_at >= TIMESTAMP '2024-01-01'
    UNION
    SELECT lot_id FROM operation_history WHERE entry_date IS NULL OR entry_date >= DATE '2024-01-01'
)
SELECT *, if(lot_id IN (FROM touched), 2, 1) AS load_no FROM panel_context
