-- uses: product_distances
SELECT CASE grouping(product_size, lot_id) WHEN 0 THEN 'lot' WHEN 1 THEN 'product' ELSE 'all' END AS level,
    product_size, lot_id,
    count(DISTINCT material_id) AS n_panels,
    count(*) AS n,
    count(*) FILTER (distance > 13.5) AS n_over,
    1e6 * n_over / n AS over_ppm,
    avg(distance) AS mean,
    stddev_samp(distance) AS stddev,
    (13.5 - mean) / nullif(3 * stddev, 0) AS cpk
FROM product_distances
GROUP BY ROLLUP (product_size, lot_id)
HAVING count(*) > 0
