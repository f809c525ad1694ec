-- uses: queue_times
SELECT op_no,
    count(*) AS n_lots,
    count(wait_seconds) AS n_waits,
    sum(wait_seconds)::BIGINT AS total_seconds,
    avg(wait_seconds) AS mean_seconds,
    quantile_cont(wait_seconds, 0.5) AS median_seconds,
    quantile_cont(wait_seconds, 0.95) AS p95_seconds,
    max(wait_seconds) AS max_seconds,
    total_seconds / sum(total_seconds) OVER () AS wait_share,
    if(n_waits > 0, rank() OVER (ORDER BY total_seconds DESC NULLS LAST), NULL)::INT AS bottleneck_rank
FROM queue_times
GROUP BY op_no
