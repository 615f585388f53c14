-- uses: product_changes, live_documents
SELECT id, is_deleted, description, value, ts, derived, note
FROM live_documents
WHERE id NOT IN (SELECT id FROM product_changes WHERE op = 'd')
