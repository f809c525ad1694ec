-- uses: panel_context, all_process_table
WITH cells AS (
    SELECT file_path,
        count(*) + 2 AS n_cells,
        coalesce(sum(length(text_value)) FILTER (starts_with(column_name, 'alarm_text_')), 0)::BIGINT AS alarm_chars
    FROM all_process_table
    GROUP BY file_path
)
SELECT COLUMNS(lambda name: name NOT LIKE '%wait%') FROM panel_context JOIN cells USING (file_path)
