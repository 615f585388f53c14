-- uses: product_operations
SELECT partition_id, record_offset, operation
FROM product_topic JOIN product_operations USING (partition_id, record_offset)
