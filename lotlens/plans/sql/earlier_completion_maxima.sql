-- uses: lot_events, queue_times
SELECT started.lot_id, started.op_no, start_time,
    max(completion.event_time) AS max_time,
    max(completion.op_no) AS max_op_no,
    max(completion.process_name) AS max_process_name,
    coalesce(max_op_no > started.op_no, false) AS out_of_order
FROM queue_times AS started
LEFT JOIN (FROM lot_events WHERE kind = 'COMP' AND in_period) AS completion
    ON completion.lot_id = started.lot_id AND completion.event_time < start_time
GROUP BY started.lot_id, started.op_no, start_time
