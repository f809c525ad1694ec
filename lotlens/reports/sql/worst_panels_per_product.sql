-- uses: panel_quality, queue_times
WITH longest AS (
    SELECT lot_id, op_no AS longest_wait_op, wait_seconds AS longest_wait_seconds
    FROM queue_times
    WHERE wait_seconds IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lot_id ORDER BY wait_seconds DESC, op_no) = 1
)
SELECT product_size, row_number() OVER (PARTITION BY product_size ORDER BY round(cpk, 9), material_id)::INT AS place,
    material_id, lot_id, mean, cpk, longest_wait_op, longest_wait_seconds
FROM panel_quality LEFT JOIN lot_products USING (lot_id) LEFT JOIN longest USING (lot_id)
WHERE cpk IS NOT NULL
QUALIFY place <= 10
