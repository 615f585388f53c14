-- uses: product_changes
WITH states AS (
    SELECT *, op <> 'd' AND list_contains(
        regexp_extract_all(lower(coalesce(description, '')), '[\pL\pM\pN_]+'), 'product'
    ) AS is_hit
    FROM product_changes
)
SELECT id, partition_id, record_offset, broker_ts, if(is_hit, 'enter', 'leave') AS transition
FROM states
QUALIFY is_hit <> lag(is_hit, 1, false) OVER (PARTITION BY id ORDER BY record_offset, partition_id)
