-- uses: product_hits
SELECT id, is_deleted, description, value, ts, derived, note FROM product_hits
