-- uses: latest_product_changes
SELECT id, false AS is_deleted, description, value, ts, derived
FROM latest_product_changes
WHERE op <> 'd'
