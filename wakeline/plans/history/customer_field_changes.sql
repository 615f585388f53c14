-- uses: customer_changes
SELECT partition_id, record_offset, id, field_name,
       before_image ->> field_name AS old_value, image ->> field_name AS new_value, broker_ts
FROM customer_changes, unnest(['first_name', 'last_name', 'email']) AS fields(field_name)
WHERE op = 'u' AND before_image IS NOT NULL AND old_value IS DISTINCT FROM new_value
