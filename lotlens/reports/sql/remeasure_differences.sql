-- uses: distances
WITH originals AS (
    SELECT file_path, material_id, modified_at, mean
    FROM (SELECT file_path, material_id, avg(distance) AS mean FROM distances GROUP BY ALL)
    JOIN measurement_files USING (file_path)
    QUALIFY row_number() OVER (PARTITION BY material_id, file_bytes ORDER BY modified_at, file_path) = 1
)
SELECT file_path, material_id,
    row_number() OVER panel AS measurement_no,
    lag(file_path) OVER panel AS previous_path,
    date_diff('microsecond', lag(modified_at) OVER panel, modified_at) / 1e6 AS gap_seconds,
    mean,
    lag(mean) OVER panel AS previous_mean,
    round(mean - previous_mean, 6) AS mean_change
FROM originals
WINDOW panel AS (PARTITION BY material_id ORDER BY modified_at, file_path)
QUALIFY measurement_no > 1
