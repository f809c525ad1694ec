-- uses: first_run_readings, panel_quality
WITH fits AS (
    SELECT process, unit, sensor, count(*) AS n, avg(reading) AS sensor_mean,
        corr(mean, reading) AS r,
        regr_slope(mean, reading) AS b,
        n >= 3 AND max(reading) - min(reading) >= 1e-9 AND max(mean) - min(mean) >= 1e-9 AS usable
    FROM first_run_readings JOIN (SELECT material_id, mean FROM panel_quality) USING (material_id)
    GROUP BY process, unit, sensor
)
SELECT process, unit, sensor, n, sensor_mean, if(usable, r, NULL) AS correlation, if(usable, b, NULL) AS slope
FROM fits
