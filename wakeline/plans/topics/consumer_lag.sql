-- uses: product_records
WITH placed AS (
    SELECT commit_id, group_name, partition_id, next_offset, commit_ts,
           max(record_offset) FILTER (epoch_us(broker_ts) <= epoch_us(commit_ts)) + 1 AS end_offset,
           arg_min(broker_ts, record_offset) FILTER (record_offset >= next_offset) AS waiting_since
    FROM consumer_commits LEFT JOIN product_records USING (partition_id)
    GROUP BY ALL
)
SELECT commit_id, group_name, partition_id, end_offset,
       greatest(end_offset - next_offset, 0) AS offset_lag,
       if(offset_lag = 0, 0, greatest((epoch_us(commit_ts) - epoch_us(waiting_since)) // 1000, 0))
           AS time_lag_ms
FROM placed
