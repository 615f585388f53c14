-- The first delivery of each database change.
-- uses: product_changes
SELECT *, make_timestamp(commit_ms * 1000) AS commit_ts
FROM product_changes
WHERE lsn IS NOT NULL AND commit_ms IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY record_offset, partition_id) = 1
