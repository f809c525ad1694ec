-- uses: distances, queue_times
WITH ranked AS (
    SELECT op_no, wait_seconds, shift,
        rank() OVER (PARTITION BY op_no ORDER BY wait_seconds)
            + (count(*) OVER (PARTITION BY op_no, wait_seconds) - 1) / 2 AS wait_rank,
        rank() OVER (PARTITION BY op_no ORDER BY shift)
            + (count(*) OVER (PARTITION BY op_no, shift) - 1) / 2 AS shift_rank,
        median(wait_seconds) OVER (PARTITION BY op_no) AS middle
    FROM queue_times
    JOIN (SELECT lot_id, round(avg(distance), 9) AS shift FROM distances GROUP BY lot_id) USING (lot_id)
    WHERE wait_seconds IS NOT NULL
)
SELECT op_no, count(*) AS n_lots,
    if(n_lots >= 3 AND isfinite(corr(wait_rank, shift_rank)), round(corr(wait_rank, shift_rank), 6), NULL)
        AS rank_correlation,
    max(middle) AS median_wait_seconds,
    avg(shift) FILTER (wait_seconds <= middle) AS shift_short,
    avg(shift) FILTER (wait_seconds > middle) AS shift_long
FROM ranked
GROUP BY op_no
