-- uses: gauge_texts, measurement_pairs
SELECT file_path, modified_at, lot_id, material_id, point_name, distance
FROM measurement_pairs JOIN gauge_texts USING (file_path)
WHERE distance IS NOT NULL
