-- uses: stream_file_capability, log_rows
SELECT file_path, file.material_id, modified_at, mean, cpk, st_time, eqp_id, press_mpa
FROM stream_file_capability AS file
LEFT JOIN (FROM log_rows WHERE process = 'lamination' AND unit_name = 'PRESS' AND press_mpa IS NOT NULL) AS run
    ON run.panel = file.material_id AND st_time BETWEEN modified_at - INTERVAL 30 DAYS AND modified_at
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY st_time DESC, press_mpa DESC, eqp_id NULLS LAST) = 1
