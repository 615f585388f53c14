-- uses: product_changes
SELECT partition_id, record_offset, id, lsn,
       max(lsn) OVER (
           PARTITION BY id ORDER BY record_offset, partition_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS seen_lsn,
       if(lsn = seen_lsn, 'repeat', 'stale') AS kind
FROM product_changes
QUALIFY lsn <= seen_lsn
