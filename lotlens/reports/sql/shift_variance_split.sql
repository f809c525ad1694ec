-- uses: product_distances
WITH centred AS (
    SELECT *,
        avg(distance) OVER (PARTITION BY material_id) AS panel_mean,
        avg(distance) OVER (PARTITION BY lot_id) AS lot_mean,
        avg(distance) OVER (PARTITION BY product_size) AS product_mean
    FROM product_distances
), sums AS (
    SELECT product_size, count(DISTINCT lot_id) AS n_lots, count(DISTINCT material_id) AS n_panels, count(*) AS n,
        sum((lot_mean - product_mean) ** 2) AS lots,
        sum((panel_mean - lot_mean) ** 2) AS panels,
        sum((distance - panel_mean) ** 2) AS points
    FROM centred
    GROUP BY product_size
)
SELECT product_size, n_lots, n_panels, n,
    if(lots < 1e-9, 0, lots) AS ss_lots,
    if(panels < 1e-9, 0, panels) AS ss_panels,
    if(points < 1e-9, 0, points) AS ss_within,
    ss_lots + ss_panels + ss_within AS ss_total,
    ss_lots / nullif(ss_total, 0) AS lot_share
FROM sums
