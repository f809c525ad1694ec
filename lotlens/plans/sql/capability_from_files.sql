-- uses: gauge_texts, measurement_pairs
-- Many means end on exactly half a hundredth, so the order of adding decides how they round.
WITH figures AS (
    SELECT file_path,
        count(distance) AS n,
        count(*) FILTER (starts_with(point_name, '距離') AND distance IS NULL) AS n_bad,
        sum(distance ORDER BY pair_no, row_no) / count(distance) AS mean,
        if(count(distance) > 1 AND min(distance) = max(distance), 0, stddev_samp(distance)) AS stddev
    FROM measurement_pairs
    GROUP BY file_path
)
SELECT file_path, lot_id, material_id, n, n_bad,
    round_even(figures.mean * 100, 0) / 100 AS mean,
    round_even(figures.stddev * 100, 0) / 100 AS stddev,
    round_even((13.5 - figures.mean) / nullif(3 * figures.stddev, 0) * 100, 0) / 100 AS cpk
FROM figures JOIN gauge_texts USING (file_path)
