-- uses: timed_entries
SELECT *, entry_date <= DATE '2024-01-25' AS in_period
FROM timed_entries
WHERE kind IN ('OPST', 'COMP') AND event_time IS NOT NULL
