-- uses: live_documents
SELECT id, description, value
FROM live_documents
WHERE list_has_any(tokens, ['product', 'products'])
  AND list_has_any(tokens, ['steel', 'copper', 'oak', 'Glass'])
  AND NOT is_deleted AND value >= 10 AND value < 500
