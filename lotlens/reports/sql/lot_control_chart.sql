-- uses: product_distances
WITH lots AS (
    SELECT lot_id, product_size, min(modified_at) AS measured_at, avg(distance) AS lot_mean
    FROM product_distances
    GROUP BY ALL
), ordered AS (
    SELECT *,
        row_number() OVER chart AS lot_position,
        abs(lot_mean - lag(lot_mean) OVER chart) AS moving_range,
        avg(lot_mean) OVER (PARTITION BY product_size) AS centre,
        lot_mean - centre > 1e-9 AS is_high
    FROM lots
    WINDOW chart AS (PARTITION BY product_size ORDER BY measured_at, lot_id)
), sided AS (
    SELECT *,
        avg(moving_range) OVER (PARTITION BY product_size) / 1.128 AS sigma,
        lot_position - row_number() OVER (PARTITION BY product_size, is_high ORDER BY lot_position) AS run_no
    FROM ordered
)
SELECT lot_id, product_size, measured_at, lot_position, lot_mean, centre,
    centre - 3 * sigma AS lower_limit,
    centre + 3 * sigma AS upper_limit,
    coalesce(abs(lot_mean - centre) > 3 * sigma + 1e-9, false) AS beyond_limits,
    row_number() OVER (PARTITION BY product_size, is_high, run_no ORDER BY lot_position) AS run_length
FROM sided
