-- uses: customer_changes
SELECT partition_id, record_offset, op, id, first_name, last_name, email
FROM customer_topic JOIN customer_changes USING (partition_id, record_offset)
