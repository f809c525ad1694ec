-- uses: distinct_log_rows
WITH pieces AS (
    SELECT process, eqp_id, st_time, end_time,
        unnest(range(date_trunc('day', st_time), end_time, INTERVAL 1 DAY)) AS midnight
    FROM distinct_log_rows
    WHERE eqp_id IS NOT NULL AND end_time > st_time
), steps AS (
    SELECT process, eqp_id, midnight, greatest(st_time, midnight) AS instant, 1 AS step FROM pieces
    UNION ALL
    SELECT process, eqp_id, midnight, least(end_time, midnight + INTERVAL 1 DAY), -1 FROM pieces
), levels AS (
    SELECT process, eqp_id, midnight,
        count(*) FILTER (step = 1) AS n_starts,
        sum(sum(step)) OVER machine_day AS running,
        date_diff('microsecond', instant, lead(instant) OVER machine_day) AS micros
    FROM steps
    GROUP BY process, eqp_id, midnight, instant
    WINDOW machine_day AS (PARTITION BY process, eqp_id, midnight ORDER BY instant)
)
SELECT process, eqp_id, midnight::DATE AS work_date,
    sum(n_starts)::BIGINT AS n_runs,
    sum(micros) FILTER (running > 0) / 1e6 AS busy_seconds,
    busy_seconds / 86400 AS utilisation,
    max(running)::BIGINT AS peak_runs
FROM levels
GROUP BY process, eqp_id, midnight
