-- uses: latest_product_changes
SELECT id, op = 'd' AS is_deleted, record_offset, broker_ts
FROM latest_product_changes
WHERE op <> 'd' OR broker_ts >= (SELECT max(broker_ts) FROM product_records) - INTERVAL 48 HOUR
