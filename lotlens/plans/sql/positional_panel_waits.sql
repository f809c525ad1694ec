-- uses: queue_times, operation_first_seen, capability_from_files
WITH operations AS (
    SELECT lot_id, op_no,
        row_number() OVER (PARTITION BY lot_id ORDER BY seen_position)::INT AS row_no,
        count(wait_seconds) OVER (PARTITION BY lot_id) AS n_waits,
        sum(wait_seconds) OVER (PARTITION BY lot_id)::BIGINT AS total_wait_seconds
    FROM queue_times JOIN operation_first_seen USING (lot_id, op_no)
), files AS (
    SELECT lot_id, file_path, material_id, row_number() OVER (PARTITION BY lot_id ORDER BY file_path)::INT AS row_no
    FROM capability_from_files
)
SELECT lot_id, row_no, op_no, file_path, material_id, n_waits, total_wait_seconds
FROM operations LEFT JOIN files USING (lot_id, row_no)
WHERE row_no <= 10
