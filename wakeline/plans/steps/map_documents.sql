-- uses: product_hits
SELECT id, is_deleted, description, value, iso_ts AS "timestamp", derived, note FROM product_hits
