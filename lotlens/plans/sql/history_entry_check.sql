-- uses: timed_entries
SELECT entry_no, lot_id, event_time,
    CASE
        WHEN entry_date IS NULL THEN 'no_date'
        WHEN event_time IS NULL THEN 'bad_time'
        WHEN kind IS NULL OR kind NOT IN ('OPST', 'COMP') THEN 'other_kind'
        WHEN entry_date > DATE '2024-01-25' THEN 'after_cutoff'
        WHEN row_number() OVER (PARTITION BY lot_id, kind, op_no, event_time ORDER BY entry_no) > 1 THEN 'repeat'
        WHEN op_no IS NULL THEN 'no_operation'
        ELSE 'ok'
    END AS status
FROM timed_entries
