-- uses: panel_route_trace, panel_quality
WITH visits AS (
    SELECT process, eqp_id, mean, cpk
    FROM panel_route_trace JOIN panel_quality USING (material_id)
    WHERE eqp_id IS NOT NULL
), sides AS (
    SELECT process, machine.eqp_id, visits.eqp_id = machine.eqp_id AS own, mean, cpk
    FROM (SELECT DISTINCT process, eqp_id FROM visits) AS machine JOIN visits USING (process)
), compared AS (
    SELECT process, eqp_id,
        count(*) FILTER (own) AS n_panels,
        count(*) FILTER (own AND cpk < 1.33) AS n_low,
        avg(mean) FILTER (own) AS mean_shift,
        count(*) FILTER (NOT own) AS n_others,
        avg(mean) FILTER (NOT own) AS others_shift,
        sqrt(var_samp(mean) FILTER (own) / n_panels + var_samp(mean) FILTER (NOT own) / n_others) AS spread
    FROM sides
    GROUP BY process, eqp_id
)
SELECT * EXCLUDE (spread), if(spread >= 1e-9, (mean_shift - others_shift) / spread, NULL) AS t_value FROM compared
