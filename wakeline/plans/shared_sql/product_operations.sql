-- The name of each distinct product record's operation.
-- uses: product_records
SELECT partition_id, record_offset, broker_ts,
       CASE envelope ->> '$.payload.op'
            WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
            WHEN 'r' THEN 'read (applies to only snapshots)'
            WHEN 't' THEN 'truncate' WHEN 'm' THEN 'message'
            ELSE if(record_value IS NULL, 'tombstone', 'unknown')
       END AS operation
FROM product_records
