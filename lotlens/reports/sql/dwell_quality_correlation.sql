-- uses: first_run_per_unit, panel_quality
WITH pairs AS (
    SELECT process, unit, date_diff('microsecond', st_time, end_time) / 1e6 AS dwell, round(mean, 9) AS shift
    FROM first_run_per_unit JOIN (SELECT material_id, mean FROM panel_quality) USING (material_id)
    WHERE end_time > st_time
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY process, unit ORDER BY dwell)
            + (count(*) OVER (PARTITION BY process, unit, dwell) - 1) / 2 AS dwell_rank,
        rank() OVER (PARTITION BY process, unit ORDER BY shift)
            + (count(*) OVER (PARTITION BY process, unit, shift) - 1) / 2 AS shift_rank,
        median(dwell) OVER (PARTITION BY process, unit) AS middle
    FROM pairs
)
SELECT process, unit, count(*) AS n,
    if(n >= 3 AND isfinite(corr(dwell_rank, shift_rank)), round(corr(dwell_rank, shift_rank), 6), NULL)
        AS rank_correlation,
    max(middle) AS median_seconds,
    avg(shift) FILTER (dwell <= middle) AS shift_short,
    avg(shift) FILTER (dwell > middle) AS shift_long,
    count(*) FILTER (dwell > 5 * middle) AS n_stuck
FROM ranked
GROUP BY process, unit
