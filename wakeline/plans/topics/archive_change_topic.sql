-- uses: product_records
SELECT partition_id, record_offset, topic, record_key, record_value, broker_ts,
       broker_ts::DATE AS broker_date
FROM product_records
