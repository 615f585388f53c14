-- uses: latest_product_changes
SELECT id, description, value, ts, derived
FROM latest_product_changes
WHERE op <> 'd' AND 'product' IN regexp_extract_all(lower(description), '[\pL\pM\pN_]+')
