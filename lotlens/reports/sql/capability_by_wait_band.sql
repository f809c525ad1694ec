-- uses: distances, queue_times
WITH lots AS (
    SELECT lot_id, avg(distance) AS shift, (13.5 - shift) / nullif(3 * stddev_samp(distance), 0) AS cpk
    FROM distances
    GROUP BY lot_id
), bands AS (
    SELECT op_no,
        list_max([h FOR h IN [0, 1, 2, 4, 8, 12, 24, 48, 96] IF wait_seconds >= h * 3600]) AS from_hours,
        count(*) AS n_lots,
        count(*) FILTER (cpk < 1.33) AS n_low,
        avg(shift) AS mean_shift
    FROM queue_times JOIN lots USING (lot_id)
    WHERE wait_seconds IS NOT NULL
    GROUP BY ALL
)
SELECT *, (sum(n_lots) OVER longer)::BIGINT AS n_beyond, sum(n_low) OVER longer / n_beyond AS low_share_beyond
FROM bands
WINDOW longer AS (PARTITION BY op_no ORDER BY from_hours DESC)
