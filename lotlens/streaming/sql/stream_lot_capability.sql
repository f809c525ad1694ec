-- uses: product_distances
SELECT lot_id, product_size,
    count(DISTINCT file_path) AS n_files,
    max(modified_at) AS last_modified_at,
    count(*) AS n,
    count(*) FILTER (distance > 13.5) AS n_over,
    avg(distance) AS mean,
    stddev_samp(distance) AS stddev,
    (13.5 - mean) / nullif(3 * stddev, 0) AS cpk
FROM product_distances
GROUP BY lot_id, product_size
