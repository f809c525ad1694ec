-- uses: lot_events
WITH starts AS (
    SELECT lot_id, op_no, max(event_time) AS start_time
    FROM lot_events
    WHERE kind = 'OPST' AND in_period AND op_no IS NOT NULL
    GROUP BY lot_id, op_no
)
SELECT starts.*, completion.event_time AS comp_time, date_diff('second', comp_time, start_time) AS wait_seconds
FROM starts
ASOF LEFT JOIN (FROM lot_events WHERE kind = 'COMP' AND in_period) AS completion
    ON completion.lot_id = starts.lot_id AND completion.event_time < starts.start_time
