-- uses: panel_context, queue_times, wide_cells
WITH files AS (
    SELECT unnest(['lamination', 'precure', 'desmear', 'electroless', 'circuit', 'plating', 'strip']) AS process,
        COLUMNS(lambda name: name NOT LIKE '%wait%')
    FROM panel_context
), logged AS (
    SELECT process, material_id, count(DISTINCT unit) AS n_units, count(*) AS log_cells
    FROM wide_cells
    GROUP BY process, material_id
), waited AS (
    SELECT lot_id, count(wait_seconds) AS n_waits, sum(wait_seconds)::BIGINT AS total_wait_seconds
    FROM queue_times
    GROUP BY lot_id
)
SELECT files.*, coalesce(n_units, 0) AS n_units, coalesce(log_cells, 0) AS log_cells,
    coalesce(n_waits, 0) AS n_waits, total_wait_seconds
FROM files LEFT JOIN logged USING (process, material_id) LEFT JOIN waited USING (lot_id)
