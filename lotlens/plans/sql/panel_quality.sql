-- uses: distances
SELECT material_id, lot_id,
    min(modified_at) AS measured_at,
    count(DISTINCT file_path) AS n_files,
    count(*) AS n,
    count(*) FILTER (distance > 13.5) AS n_over,
    max(distance) AS max_distance,
    avg(distance) AS mean,
    stddev_samp(distance) AS stddev,
    (13.5 - mean) / nullif(3 * stddev, 0) AS cpk
FROM distances
GROUP BY material_id, lot_id
