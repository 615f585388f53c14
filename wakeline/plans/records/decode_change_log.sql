-- uses: product_changes
SELECT partition_id, record_offset,
       CASE op WHEN 'c' THEN 'create' WHEN 'u' THEN 'update' WHEN 'd' THEN 'delete'
               ELSE 'read (applies to only snapshots)' END AS operation,
       source_table, id, description, value, timestamp_us
FROM product_changes
