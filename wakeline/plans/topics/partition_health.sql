WITH keys AS (
    SELECT source_name, partition_id, record_key, count(*) AS records, sum(copies) AS deliveries,
           min(record_offset) AS lowest, max(record_offset) AS highest,
           count(*) - count(record_value) AS nulls, sum(strlen(record_value)) AS bytes
    FROM (
        SELECT 'product' AS source_name, *, count(*) AS copies FROM product_topic GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'customer' AS source_name, *, count(*) AS copies FROM customer_topic GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT source_name, partition_id, sum(records)::BIGINT AS record_count,
       sum(deliveries)::BIGINT - record_count AS redelivered,
       min(lowest) AS first_offset, max(highest) AS last_offset,
       last_offset - first_offset + 1 - record_count AS missing_offsets,
       sum(nulls)::BIGINT AS tombstones, coalesce(sum(bytes), 0)::BIGINT AS value_bytes,
       count(record_key) AS key_count,
       coalesce(max(records) FILTER (record_key IS NOT NULL), 0) AS top_key_records
FROM keys
GROUP BY source_name, partition_id
