-- uses: capability_from_files, queue_times
WITH lot_waits AS (
    SELECT lot_id,
        map_from_entries(list((op_no, wait_seconds))) AS waits,
        count(wait_seconds) FILTER (NOT list_contains(range(10, 201, 10), op_no)) AS other_waits
    FROM queue_times
    GROUP BY lot_id
)
SELECT file_path, material_id, lot_id, lot_products.* EXCLUDE (lot_id),
    waits[10] AS wait_10, waits[20] AS wait_20, waits[30] AS wait_30, waits[40] AS wait_40,
    waits[50] AS wait_50, waits[60] AS wait_60, waits[70] AS wait_70, waits[80] AS wait_80,
    waits[90] AS wait_90, waits[100] AS wait_100, waits[110] AS wait_110, waits[120] AS wait_120,
    waits[130] AS wait_130, waits[140] AS wait_140, waits[150] AS wait_150, waits[160] AS wait_160,
    waits[170] AS wait_170, waits[180] AS wait_180, waits[190] AS wait_190, waits[200] AS wait_200,
    coalesce(other_waits, 0) AS other_waits, mean, stddev, cpk
FROM capability_from_files LEFT JOIN lot_products USING (lot_id) LEFT JOIN lot_waits USING (lot_id)
