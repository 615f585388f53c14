-- uses: product_commits, source_documents
WITH states AS (
    SELECT * FROM product_commits
    WHERE commit_ts <= TIMESTAMP '2024-03-10 12:00:00'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC) = 1
)
SELECT id, description, value, ts, derived FROM states WHERE op <> 'd'
UNION ALL
SELECT * FROM source_documents ANTI JOIN states USING (id)
