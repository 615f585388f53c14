-- levenshtein counts bytes, so each character outside ASCII first becomes a single one.
-- uses: document_tokens
SELECT id, term AS matched_term,
       levenshtein(regexp_replace(term, '[^ -~]', '?', 'g'), 'product')::INTEGER AS distance
FROM document_tokens
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance, term) = 1
