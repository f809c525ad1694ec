-- uses: gauge_texts, measurement_fields
WITH counted AS (
    SELECT file_path, count(*) AS n_rows, count(*) FILTER (len(fields) IN (2, 4)) AS n_usable
    FROM measurement_fields
    GROUP BY file_path
)
SELECT file_path,
    coalesce(problem, CASE WHEN separator IS NULL THEN 'no_delimiter' WHEN n_usable = 0 THEN 'no_pairs' ELSE 'ok' END) AS status,
    CASE separator WHEN ' ' THEN 'space' WHEN chr(9) THEN 'tab' END AS delimiter,
    n_rows,
    n_usable
FROM gauge_texts LEFT JOIN counted USING (file_path)
