SELECT partition_id, record_offset, broker_ts AT TIME ZONE 'UTC' AS broker_ts,
       (epoch_us(broker_ts) % 2000000 + 2000000) % 2000000 // 1000 - 1999 AS lag_ms
FROM product_topic
