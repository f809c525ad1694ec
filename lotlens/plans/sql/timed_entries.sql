-- Every history entry with its event time, which is null unless date and time are usable.
SELECT *,
    entry_date + TRY_CAST(
        if(regexp_full_match(entry_time, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d'), entry_time, NULL) AS TIME
    ) AS event_time
FROM operation_history
