-- uses: log_rows, capability_from_files
WITH sightings AS (
    SELECT panel AS material_id, process AS source FROM log_rows WHERE panel IS NOT NULL
    UNION SELECT material_id, 'requests' FROM requested_panels
    UNION SELECT material_id, 'gauges' FROM capability_from_files
), panels AS (
    SELECT material_id, list(source) AS sources FROM sightings GROUP BY material_id
)
SELECT material_id,
    list_contains(sources, 'requests') AS requested,
    list_contains(sources, 'gauges') AS measured,
    (len(sources) - requested::INT - measured::INT)::INT AS n_processes,
    array_to_string(list_filter(
        ['circuit', 'desmear', 'electroless', 'lamination', 'plating', 'precure', 'strip'],
        lambda process: NOT list_contains(sources, process)
    ), ',') AS missing_processes
FROM panels
WHERE len(sources) < 9
