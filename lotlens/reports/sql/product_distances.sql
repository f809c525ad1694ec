-- uses: distances
SELECT distances.*, product_size FROM distances LEFT JOIN lot_products USING (lot_id)
