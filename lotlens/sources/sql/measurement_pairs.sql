-- uses: measurement_fields
WITH pairs AS (
    SELECT file_path, row_no, 1 AS pair_no, fields[1] AS point_name, fields[2] AS value_text
    FROM measurement_fields WHERE len(fields) IN (2, 4)
    UNION ALL
    SELECT file_path, row_no, 2, fields[3], fields[4] FROM measurement_fields WHERE len(fields) = 4
), parsed AS (
    SELECT *,
        TRY_CAST(regexp_extract(
            value_text, '^[\t-\r\x85\pZ]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[\t-\r\x85\pZ]*$', 1
        ) AS DOUBLE) * 1000 AS scaled
    FROM pairs
)
SELECT * EXCLUDE (scaled), if(starts_with(point_name, '距離') AND isfinite(scaled), scaled, NULL) AS distance
FROM parsed
