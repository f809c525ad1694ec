-- uses: queue_times
WITH midnights AS (
    SELECT *, unnest(generate_series(date_trunc('day', comp_time), start_time, INTERVAL 1 DAY)) AS midnight
    FROM queue_times
)
SELECT op_no, midnight::DATE AS queue_date, count(*) AS n_lots,
    avg(date_diff('second', comp_time, midnight)) AS mean_age_seconds,
    max(date_diff('second', comp_time, midnight)) AS max_age_seconds
FROM midnights
WHERE comp_time <= midnight AND midnight < start_time
GROUP BY op_no, midnight
