-- uses: product_distances, measurement_pairs
WITH gauges AS (
    SELECT file_path, first(value_text ORDER BY row_no, pair_no) AS gauge
    FROM measurement_pairs
    WHERE point_name = '測定機'
    GROUP BY file_path
), measured AS (
    SELECT *, date_trunc('week', modified_at)::DATE AS week_start
    FROM product_distances LEFT JOIN gauges USING (file_path)
), peers AS (
    SELECT week_start, product_size, gauge, median(avg(distance)) OVER alike AS expected
    FROM measured
    WHERE gauge IS NOT NULL
    GROUP BY week_start, product_size, gauge
    WINDOW alike AS (PARTITION BY week_start, product_size)
    QUALIFY count(*) OVER alike > 1
)
SELECT week_start, gauge, count(DISTINCT file_path) AS n_files, count(*) AS n, avg(distance) AS mean,
    count(expected) AS n_compared, avg(distance - expected) AS bias
FROM measured LEFT JOIN peers USING (week_start, product_size, gauge)
GROUP BY week_start, gauge
