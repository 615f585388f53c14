-- uses: product_changes
SELECT id, lsn, description, value, ts, derived
FROM product_changes
QUALIFY op <> 'd' AND row_number() OVER (
    PARTITION BY id ORDER BY lsn DESC NULLS LAST, record_offset DESC, partition_id DESC
) = 1
