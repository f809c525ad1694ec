WITH panels AS (SELECT DISTINCT material_id, lot_id FROM requested_panels)
SELECT *, false AS is_default FROM panels JOIN lot_products USING (lot_id)
UNION ALL
SELECT *, '10x20', '100x200', 100, 2, 'top', 'film-a', 'r1', 'r2', 'r3', true
FROM panels ANTI JOIN lot_products USING (lot_id)
