-- uses: wide_cells
WITH units AS (
    SELECT process, unit,
        row_number() OVER (
            PARTITION BY process ORDER BY min(time_value) FILTER (source_column = 'st_time') NULLS LAST, unit
        )::INT AS unit_position
    FROM wide_cells
    GROUP BY process, unit
)
SELECT process, unit, source_column, unit_position,
    if(
        unit_position = min(unit_position) OVER (PARTITION BY process, source_column),
        source_column,
        source_column || '_' || unit
    ) AS column_name,
    count(*) AS n_filled
FROM wide_cells JOIN units USING (process, unit)
GROUP BY process, unit, source_column, unit_position
