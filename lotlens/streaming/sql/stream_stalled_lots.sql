-- uses: lot_events
SELECT DISTINCT lot_id, op_no, event_time AS comp_time,
    (
        SELECT min(event_time) FROM lot_events AS later
        WHERE later.kind = 'OPST' AND later.lot_id = completion.lot_id AND later.event_time >= completion.event_time
    ) AS resumed_at
FROM lot_events AS completion
WHERE kind = 'COMP' AND op_no IS DISTINCT FROM 200
    AND (SELECT max(event_time) FROM lot_events) > event_time + INTERVAL 24 HOURS
    AND coalesce(resumed_at > event_time + INTERVAL 24 HOURS, true)
