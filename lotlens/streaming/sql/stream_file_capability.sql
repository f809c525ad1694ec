-- uses: capability_from_files
SELECT file_path, modified_at, lot_id, material_id, n, n_bad, mean, stddev, cpk
FROM capability_from_files JOIN measurement_files USING (file_path)
