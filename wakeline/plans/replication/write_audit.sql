-- uses: product_changes
SELECT partition_id, record_offset, id, write_action, broker_ts FROM product_changes
