-- uses: product_changes
WITH writes AS (
    SELECT partition_id, record_offset, id, write_action,
           if(op = 'd', NULL, description) AS description,
           if(op = 'd', NULL, value) AS value,
           if(op = 'd', NULL, ts) AS ts
    FROM product_changes
)
SELECT * FROM writes
WINDOW in_topic AS (PARTITION BY id ORDER BY record_offset, partition_id)
QUALIFY lag((write_action, description, value, ts)) OVER in_topic
    IS DISTINCT FROM (write_action, description, value, ts)
