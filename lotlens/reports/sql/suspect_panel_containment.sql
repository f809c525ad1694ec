-- uses: panel_route_trace, panel_quality
WITH visits AS (
    SELECT process, material_id, eqp_id, epoch_us(first_start) AS micros, cpk
    FROM panel_route_trace LEFT JOIN panel_quality USING (material_id)
)
SELECT own.process, own.material_id, own.eqp_id,
    count(*) AS n_failing,
    first(other.material_id ORDER BY abs(other.micros - own.micros), other.material_id) AS nearest_failing,
    min(abs(other.micros - own.micros)) / 1e6 AS gap_seconds,
    own.cpk AS own_cpk
FROM visits AS own
JOIN visits AS other USING (process, eqp_id)
WHERE other.cpk < 1 AND other.material_id != own.material_id AND abs(other.micros - own.micros) <= 300000000
GROUP BY ALL
