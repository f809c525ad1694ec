-- uses: lot_events
SELECT entry_no, lot_id, op_no, event_time AS start_time, process_name, remark,
    dense_rank() OVER (PARTITION BY lot_id, op_no ORDER BY event_time) - 1 AS n_earlier_starts
FROM lot_events
WHERE kind = 'OPST' AND in_period AND op_no IS NOT NULL
QUALIFY event_time = max(event_time) OVER (PARTITION BY lot_id, op_no)
