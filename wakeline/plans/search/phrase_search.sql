-- uses: document_tokens
SELECT id, description, count(*) AS occurrences, min(position) AS first_position
FROM document_tokens JOIN live_documents USING (id)
WHERE term = 'stainless' AND tokens[position + 2] = 'steel'
GROUP BY id, description
