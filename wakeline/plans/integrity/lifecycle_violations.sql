-- uses: product_commits
WITH steps AS (
    SELECT id, lsn, op,
           coalesce(lag(op) OVER (PARTITION BY id ORDER BY lsn) <> 'd',
                    id IN (SELECT id FROM product_rows)) AS existed
    FROM product_commits
)
SELECT id, lsn,
       CASE WHEN op = 'c' AND existed THEN 'create_existing'
            WHEN op = 'u' AND NOT existed THEN 'update_missing'
            WHEN op = 'd' AND NOT existed THEN 'delete_missing' END AS violation
FROM steps
WHERE violation IS NOT NULL
