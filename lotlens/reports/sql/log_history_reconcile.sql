-- uses: distinct_log_rows, lot_events
WITH runs AS (
    SELECT process, panel[:10] AS lot_id, st_time,
        MAP {
            'lamination': 40, 'precure': 50, 'desmear': 70, 'electroless': 90, 'circuit': 120, 'plating': 140,
            'strip': 150
        }[process] AS op_no
    FROM distinct_log_rows
    WHERE panel IS NOT NULL AND st_time IS NOT NULL
), changes AS (
    SELECT lot_id, op_no, event_time, bool_or(kind = 'OPST') AS is_open FROM lot_events GROUP BY ALL
), classified AS (
    SELECT process, runs.lot_id, coalesce(is_open, false) AS inside,
        EXISTS (FROM lot_events WHERE lot_events.lot_id = runs.lot_id AND lot_events.op_no = runs.op_no) AS tracked
    FROM runs
    ASOF LEFT JOIN changes ON changes.lot_id = runs.lot_id AND changes.op_no = runs.op_no AND event_time <= st_time
)
SELECT process, lot_id, count(*) AS n_runs,
    count(*) FILTER (inside) AS n_inside,
    count(*) FILTER (tracked AND NOT inside) AS n_outside,
    count(*) FILTER (NOT tracked) AS n_untracked
FROM classified
GROUP BY process, lot_id
