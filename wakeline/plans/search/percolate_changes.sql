-- uses: product_changes, query_terms
WITH written AS (SELECT * FROM product_changes WHERE op <> 'd'),
written_terms AS (
    SELECT partition_id, record_offset, id,
           unnest(regexp_extract_all(lower(description), '[\pL\pM\pN_]+')) AS term
    FROM written
),
pairs AS (
    SELECT partition_id, record_offset, id, query_id
    FROM written_terms JOIN query_terms USING (term)
    GROUP BY partition_id, record_offset, id, query_id, clause_count
    HAVING count(DISTINCT clause_number) = clause_count
    UNION ALL
    SELECT partition_id, record_offset, id, query_id
    FROM written, saved_queries
    WHERE len(clauses) = 0
)
SELECT pairs.*, subscriber FROM pairs JOIN saved_queries USING (query_id)
