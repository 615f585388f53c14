-- uses: product_commits
WITH closing AS (
    SELECT id, commit_ts::DATE AS commit_date,
           CASE WHEN op <> 'd' THEN {'description': description, 'value': value} END AS new_state
    FROM product_commits
    QUALIFY row_number() OVER (PARTITION BY id, commit_date ORDER BY lsn DESC) = 1
    UNION ALL
    SELECT id, NULL, {'description': description, 'value': value} FROM product_rows
),
paired AS (
    SELECT *, lag(new_state) OVER (PARTITION BY id ORDER BY commit_date NULLS FIRST) AS old_state
    FROM closing
)
SELECT commit_date, id,
       CASE WHEN old_state IS NULL THEN 'insert' WHEN new_state IS NULL THEN 'delete'
            ELSE 'update' END AS net_op,
       old_state.value AS old_value, new_state.value AS new_value,
       new_state.description AS new_description
FROM paired
WHERE commit_date IS NOT NULL AND old_state IS DISTINCT FROM new_state
