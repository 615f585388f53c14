-- uses: product_changes
SELECT partition_id, record_offset, id,
       json_object('id', id, 'is_deleted', true)::VARCHAR AS document
FROM product_topic JOIN product_changes USING (partition_id, record_offset)
WHERE op = 'd'
