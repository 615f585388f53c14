-- uses: product_changes
WITH starts AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM consumer_commits
    WHERE group_name = 'indexer'
    GROUP BY partition_id
)
SELECT id, partition_id, record_offset, write_action,
       if(op = 'd', NULL, description) AS description,
       if(op = 'd', NULL, value) AS value,
       if(op = 'd', NULL, derived) AS derived
FROM product_changes LEFT JOIN starts USING (partition_id)
WHERE next_offset IS NULL OR record_offset >= next_offset
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_offset DESC, partition_id DESC) = 1
