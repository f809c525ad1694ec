-- uses: lot_events
SELECT lot_id, op_no,
    row_number() OVER (PARTITION BY lot_id ORDER BY min(entry_no))::INT AS seen_position,
    min(entry_no) AS first_entry_no,
    first(process_name ORDER BY entry_no) AS process_name,
    count(*) AS n_entries
FROM lot_events
WHERE in_period AND op_no IS NOT NULL
GROUP BY lot_id, op_no
