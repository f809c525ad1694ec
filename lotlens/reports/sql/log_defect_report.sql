-- uses: log_rows
SELECT process, eqp_id,
    sum(copies)::BIGINT AS n_rows,
    n_rows - count(*) AS n_repeats,
    count(*) FILTER (panel IS NULL) AS n_no_panel,
    count(*) FILTER (st_time IS NULL OR end_time IS NULL) AS n_no_time,
    count(*) FILTER (end_time < st_time) AS n_backwards,
    count(*) FILTER (measured_dt > end_time + INTERVAL 1 HOUR) AS n_late,
    count(*) FILTER (coalesce(
        temp_c, conc_gl, speed_mmin, flow_lmin, press_mpa, vacuum_hpa, current_a, volt_v, ph, scale_ppm, dose_mj,
        humid_pct, spare
    ) IS NULL) AS n_no_reading
FROM (SELECT *, count(*) AS copies FROM log_rows GROUP BY ALL)
GROUP BY process, eqp_id
