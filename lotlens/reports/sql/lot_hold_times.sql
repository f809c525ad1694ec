-- uses: timed_entries
WITH ends AS (
    SELECT held.lot_id, held.op_no, held.event_time AS held_at,
        min(later.event_time) FILTER (later.kind = 'RLSE' AND later.op_no IS NOT DISTINCT FROM held.op_no) AS released,
        min(later.event_time) FILTER (later.kind = 'OPST' AND later.event_time > held.event_time) AS restarted
    FROM timed_entries AS held
    JOIN timed_entries AS later ON later.lot_id = held.lot_id AND later.event_time >= held.event_time
    WHERE held.kind = 'HOLD'
    GROUP BY held.lot_id, held.op_no, held.event_time
)
SELECT lot_id, op_no, held_at, least(released, restarted) AS ended_at,
    CASE ended_at WHEN released THEN 'release' WHEN restarted THEN 'restart' END AS ended_by,
    date_diff('second', held_at, ended_at) AS hold_seconds
FROM ends
