-- uses: document_tokens
SELECT term, id, count(*) AS frequency, list(position ORDER BY position) AS positions
FROM document_tokens
GROUP BY term, id
