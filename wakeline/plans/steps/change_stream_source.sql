SELECT partition_id, record_offset, topic, record_key, record_value,
       broker_ts AT TIME ZONE 'UTC' AS broker_ts
FROM product_topic
