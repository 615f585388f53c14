-- uses: latest_product_changes, live_documents
SELECT id, 'kept' AS outcome, description, value, ts, derived, note
FROM live_documents ANTI JOIN latest_product_changes USING (id)
UNION ALL
SELECT id, 'deleted', NULL, NULL, NULL, NULL, NULL
FROM latest_product_changes SEMI JOIN live_documents USING (id)
WHERE op = 'd'
UNION ALL
SELECT change.id, if(stored.id IS NULL, 'inserted', 'updated'),
       change.description, change.value, change.ts, change.derived,
       if(change.id IN (SELECT id FROM product_changes WHERE op = 'd'), NULL, note)
FROM latest_product_changes AS change LEFT JOIN live_documents AS stored USING (id)
WHERE op <> 'd'
