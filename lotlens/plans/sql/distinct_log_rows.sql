-- uses: log_rows
SELECT DISTINCT * FROM log_rows
