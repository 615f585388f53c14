-- The live documents that each saved query with clauses matches.
-- uses: query_terms, document_tokens
SELECT query_id, id
FROM query_terms JOIN document_tokens USING (term)
GROUP BY query_id, id, clause_count
HAVING count(DISTINCT clause_number) = clause_count
