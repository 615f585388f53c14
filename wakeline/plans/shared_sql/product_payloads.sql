-- Every product record but the tombstones, decoded. A bare payload is read as if wrapped.
-- uses: product_records
WITH payloads AS (
    SELECT *,
           coalesce(json_type(envelope, '$.payload'), 'NULL') = 'NULL' AS is_bare,
           CASE WHEN is_bare THEN envelope ELSE envelope -> '$.payload' END AS payload
    FROM product_records
    WHERE record_value IS NOT NULL
),
images AS (
    SELECT *,
           payload ->> '$.op' AS op,
           CASE WHEN op = 'd' THEN payload -> '$.before' ELSE payload -> '$.after' END AS image
    FROM payloads
)
SELECT partition_id, record_offset, record_key, record_value, broker_ts, is_bare, op,
       CASE WHEN json_type(payload) IS DISTINCT FROM 'OBJECT' THEN 'missing_payload'
            WHEN op IN ('t', 'm') THEN 'unsupported_op'
            WHEN op IS NULL OR op NOT IN ('c', 'u', 'r', 'd') THEN 'unknown_op'
            WHEN json_type(image, '$.value') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
              OR json_type(image, '$.timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
                THEN 'malformed'
            WHEN (image ->> '$.id') IS NULL THEN 'missing_key'
       END AS flaw,
       json_type(envelope) IS NOT DISTINCT FROM 'OBJECT' AS is_object,
       image ->> '$.id' AS id,
       image ->> '$.description' AS description,
       try_cast(image ->> '$.value' AS DOUBLE) AS value,
       try_cast(image ->> '$.timestamp' AS BIGINT) AS timestamp_us,
       payload ->> '$.source.table' AS source_table,
       CASE WHEN json_type(payload, '$.source.lsn') LIKE '%BIGINT'
            THEN try_cast(payload ->> '$.source.lsn' AS BIGINT) END AS lsn,
       CASE WHEN json_type(payload, '$.source.ts_ms') LIKE '%BIGINT'
            THEN try_cast(payload ->> '$.source.ts_ms' AS BIGINT) END AS commit_ms
FROM images
