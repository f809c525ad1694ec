-- uses: log_rows
WITH identified AS (
    SELECT process, eqp_id, unit, st_time, end_time,
        nullif(translate(panel, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), 'NOREAD') AS id
    FROM log_rows
), unread AS MATERIALIZED (
    SELECT *, row_number() OVER () AS run_no FROM (SELECT DISTINCT * EXCLUDE (id) FROM identified WHERE id IS NULL)
), nearby AS (
    SELECT DISTINCT run_no, process, run.unit, id
    FROM unread AS run JOIN identified AS other USING (process, eqp_id)
    WHERE id IS NOT NULL AND (
        other.end_time BETWEEN run.st_time - INTERVAL 30 SECOND AND run.st_time
        OR other.st_time BETWEEN run.end_time AND run.end_time + INTERVAL 30 SECOND
    )
), candidates AS (
    SELECT run_no, id, count(*) OVER (PARTITION BY process, unit, id) AS n_claims
    FROM nearby ANTI JOIN identified USING (process, unit, id)
)
SELECT process, eqp_id, unit, st_time, end_time,
    count(id) AS n_candidates,
    CASE WHEN count(id) = 0 THEN 'none' WHEN count(id) = 1 AND max(n_claims) = 1 THEN 'recovered' ELSE 'ambiguous' END AS status,
    if(status = 'recovered', max(id), NULL) AS material_id
FROM unread LEFT JOIN candidates USING (run_no)
GROUP BY process, eqp_id, unit, st_time, end_time
