-- uses: distances
SELECT lpad(bin(15 - grouping(film_material, precure_recipe, desmear_recipe, seed_etch_recipe)), 4, '0') AS factors,
    film_material, precure_recipe, desmear_recipe, seed_etch_recipe,
    count(DISTINCT lot_id) AS n_lots,
    count(DISTINCT material_id) AS n_panels,
    count(*) AS n,
    avg(distance) AS mean,
    stddev_samp(distance) AS stddev,
    (13.5 - mean) / nullif(3 * stddev, 0) AS cpk
FROM distances JOIN lot_products USING (lot_id)
GROUP BY CUBE (film_material, precure_recipe, desmear_recipe, seed_etch_recipe)
HAVING count(*) > 0
