-- uses: product_records
SELECT partition_id, lag(record_offset) OVER in_partition + 1 AS gap_start,
       record_offset - 1 AS gap_end, gap_end - gap_start + 1 AS missing,
       lag(broker_ts) OVER in_partition AS before_ts, broker_ts AS after_ts
FROM product_records
WINDOW in_partition AS (PARTITION BY partition_id ORDER BY record_offset)
QUALIFY missing > 0
