-- uses: product_records
SELECT partition_id, record_offset, record_key, record_value, broker_ts
FROM product_records
QUALIFY record_key IS NOT NULL
    AND record_offset = max(record_offset) OVER (PARTITION BY partition_id, record_key)
    AND (record_value IS NOT NULL OR broker_ts >= max(broker_ts) OVER () - INTERVAL 24 HOUR)
