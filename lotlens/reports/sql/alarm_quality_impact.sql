-- uses: log_rows, panel_quality
WITH alarmed AS (
    SELECT DISTINCT process, panel AS material_id, unnest(regexp_extract_all(alarm_text, '\b[EW]\d+')) AS alarm_code
    FROM log_rows
    WHERE panel IS NOT NULL
), marked AS (
    SELECT process, alarm_code, mean, cpk, met IS NOT NULL AS met
    FROM (SELECT DISTINCT process, alarm_code FROM alarmed)
    JOIN (SELECT DISTINCT process, panel AS material_id FROM log_rows WHERE panel IS NOT NULL) USING (process)
    LEFT JOIN (SELECT *, true AS met FROM alarmed) USING (process, alarm_code, material_id)
    LEFT JOIN panel_quality USING (material_id)
), compared AS (
    SELECT process, alarm_code,
        count(*) FILTER (met) AS n_panels,
        count(mean) FILTER (met) AS n_measured,
        count(*) FILTER (met AND cpk < 1.33) AS n_low,
        avg(mean) FILTER (met) AS mean_shift,
        count(mean) FILTER (NOT met) AS n_others,
        avg(mean) FILTER (NOT met) AS others_shift,
        mean_shift - others_shift AS difference,
        sqrt(var_samp(mean) FILTER (met) / n_measured + var_samp(mean) FILTER (NOT met) / n_others) AS spread
    FROM marked
    GROUP BY process, alarm_code
)
SELECT * EXCLUDE (spread), if(spread >= 1e-9, difference / spread, NULL) AS t_value FROM compared
