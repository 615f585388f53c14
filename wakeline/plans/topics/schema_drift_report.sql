-- uses: product_records, customer_records
WITH images AS (
    SELECT 'product' AS source_name, broker_ts, envelope -> '$.payload.after' AS image
    FROM product_records
    UNION ALL
    SELECT 'customer', broker_ts, envelope -> '$.payload.after' FROM customer_records
)
SELECT source_name, field.key AS field_name,
       CASE WHEN field.type = 'VARCHAR' THEN 'string'
            WHEN field.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(field.type) END AS json_type,
       count(*) AS record_count, min(broker_ts) AS first_seen, max(broker_ts) AS last_seen
FROM images, json_each(image) AS field
WHERE json_type(image) = 'OBJECT'
GROUP BY ALL
