-- uses: panel_context, queue_times, wide_cells
SELECT file_path, material_id, concat_ws('_', source_column, unit, process) AS column_name,
    num_value, time_value, text_value
FROM panel_context JOIN wide_cells USING (material_id)
UNION ALL BY NAME
SELECT file_path, material_id, 'wait_' || op_no AS column_name, wait_seconds AS num_value
FROM panel_context JOIN queue_times USING (lot_id)
WHERE wait_seconds IS NOT NULL
UNION ALL BY NAME
SELECT file_path, material_id, column_name, num_value
FROM panel_context UNPIVOT (num_value FOR column_name IN (pieces_per_panel, parts_per_piece, mean, stddev, cpk))
UNION ALL BY NAME
SELECT file_path, material_id, column_name, text_value
FROM panel_context UNPIVOT (text_value FOR column_name IN (
    lot_id, product_size, sheet_size, mounting, film_material, precure_recipe, desmear_recipe, seed_etch_recipe
))
