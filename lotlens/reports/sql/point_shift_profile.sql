-- uses: product_distances
SELECT product_size, point_name,
    count(*) AS n,
    count(DISTINCT material_id) AS n_panels,
    count(*) FILTER (distance > 13.5) AS n_over,
    avg(distance) AS mean,
    median(distance) AS median,
    max(distance) AS max_distance,
    avg(distance) / nullif(sum(sum(distance)) OVER product / sum(count(*)) OVER product, 0) AS relative_mean
FROM product_distances
GROUP BY product_size, point_name
WINDOW product AS (PARTITION BY product_size)
