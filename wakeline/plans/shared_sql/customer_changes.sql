-- The usable customer changes.
-- uses: customer_records
WITH images AS (
    SELECT *,
           envelope ->> '$.payload.op' AS op,
           envelope -> '$.payload.before' AS before_image,
           envelope -> '$.payload.source' AS source,
           CASE WHEN op = 'd' THEN before_image ELSE envelope -> '$.payload.after' END AS image
    FROM customer_records
)
SELECT partition_id, record_offset, broker_ts, op, image, source,
       CASE WHEN json_type(before_image) = 'OBJECT' THEN before_image END AS before_image,
       try_cast(image ->> '$.id' AS BIGINT) AS id,
       image ->> '$.first_name' AS first_name,
       image ->> '$.last_name' AS last_name,
       image ->> '$.email' AS email,
       CASE WHEN json_type(source, '$.pos') LIKE '%BIGINT'
            THEN try_cast(source ->> '$.pos' AS BIGINT) END AS pos
FROM images
WHERE op IN ('c', 'u', 'r', 'd') AND json_type(image, '$.id') LIKE '%BIGINT'
