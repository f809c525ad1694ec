-- uses: lot_events
WITH completion AS (
    FROM lot_events
    WHERE kind = 'COMP'
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY lot_id, event_time)
)
SELECT started.entry_no, started.lot_id, started.op_no, started.event_time AS start_time,
    completion.event_time AS comp_time, completion.op_no AS comp_op_no,
    date_diff('second', comp_time, start_time) AS wait_seconds
FROM (FROM lot_events WHERE kind = 'OPST') AS started
ASOF LEFT JOIN completion ON completion.lot_id = started.lot_id AND completion.event_time < started.event_time
