-- uses: document_tokens
SELECT DISTINCT id, term FROM document_tokens
