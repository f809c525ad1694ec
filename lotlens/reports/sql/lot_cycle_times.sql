-- uses: lot_events
WITH stretches AS (
    SELECT lot_id, event_time,
        bool_or(kind = 'OPST') AS working,
        bool_or(kind = 'COMP' AND op_no IS NOT DISTINCT FROM 200) AS finishes,
        coalesce(date_diff('second', event_time, lead(event_time) OVER (PARTITION BY lot_id ORDER BY event_time)), 0)
            AS seconds
    FROM lot_events
    GROUP BY lot_id, event_time
)
SELECT lot_id, min(event_time) AS first_time, max(event_time) AS last_time,
    sum(if(working, seconds, 0))::BIGINT AS working_seconds,
    sum(if(working, 0, seconds))::BIGINT AS waiting_seconds,
    working_seconds / nullif(working_seconds + waiting_seconds, 0) AS working_share,
    bool_or(finishes) AS finished
FROM stretches
GROUP BY lot_id
