-- uses: lot_events
WITH per_lot AS (
    SELECT lot_id, op_no, count(DISTINCT event_time) AS n_starts,
        date_diff('second', min(event_time), max(event_time)) AS seconds
    FROM lot_events
    WHERE kind = 'OPST' AND op_no IS NOT NULL
    GROUP BY lot_id, op_no
)
SELECT product_size, op_no,
    count(*) AS n_lots,
    count(*) FILTER (n_starts > 1) AS n_reworked,
    sum(n_starts - 1)::BIGINT AS n_extra_starts,
    1 - n_reworked / n_lots AS first_pass_rate,
    sum(seconds)::BIGINT AS rework_seconds
FROM per_lot LEFT JOIN lot_products USING (lot_id)
GROUP BY product_size, op_no
