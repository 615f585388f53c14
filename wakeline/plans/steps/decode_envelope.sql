-- uses: customer_changes
SELECT partition_id, record_offset, op, id, source ->> '$.table' AS source_table, pos AS log_pos,
       CASE WHEN json_type(source, '$.ts_ms') LIKE '%BIGINT'
            THEN try_cast(source ->> '$.ts_ms' AS BIGINT) END AS commit_ms
FROM customer_topic JOIN customer_changes USING (partition_id, record_offset)
