-- uses: query_matches
WITH pairs AS (
    SELECT query_id, id FROM query_matches
    UNION ALL
    SELECT query_id, id FROM saved_queries, live_documents WHERE len(clauses) = 0
)
SELECT query_id, count(id) AS hits, max(ts) AS newest_ts
FROM saved_queries LEFT JOIN pairs USING (query_id) LEFT JOIN live_documents USING (id)
GROUP BY query_id
