-- uses: latest_product_changes, source_documents
SELECT id, description, value, ts, derived, 'change' AS origin
FROM latest_product_changes
WHERE op <> 'd'
UNION ALL
SELECT *, 'snapshot' FROM source_documents ANTI JOIN latest_product_changes USING (id)
