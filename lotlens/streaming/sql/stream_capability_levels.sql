-- uses: distances
WITH items AS (
    SELECT unnest(['file', 'panel', 'lot']) AS level, unnest([file_path, material_id, lot_id]) AS item_id, *
    FROM distances
)
SELECT level, item_id,
    min(modified_at) AS measured_at,
    count(DISTINCT file_path) AS n_files,
    count(*) AS n,
    count(*) FILTER (distance > 13.5) AS n_over,
    max(distance) AS max_distance,
    avg(distance) AS mean,
    stddev_samp(distance) AS stddev,
    (13.5 - mean) / nullif(3 * stddev, 0) AS cpk
FROM items
GROUP BY level, item_id
