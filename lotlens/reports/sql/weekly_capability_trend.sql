-- uses: product_distances
WITH dated AS (
    SELECT product_size, date_trunc('week', modified_at)::DATE AS week_start, distance FROM product_distances
), weeks AS (
    SELECT product_size, week_start, count(*) AS n, avg(distance) AS mean, stddev_samp(distance) AS stddev,
        (13.5 - mean) / nullif(3 * stddev, 0) AS cpk
    FROM dated
    GROUP BY product_size, week_start
)
SELECT weeks.*, count(*) AS n_4w, avg(distance) AS mean_4w,
    (13.5 - avg(distance)) / nullif(3 * stddev_samp(distance), 0) AS cpk_4w
FROM weeks
JOIN dated ON dated.product_size IS NOT DISTINCT FROM weeks.product_size
    AND dated.week_start BETWEEN weeks.week_start - 21 AND weeks.week_start
GROUP BY ALL
