-- Compares the documents themselves, where the query compares their hashes.
-- uses: source_documents, live_documents
SELECT md5(id)[:3] AS id_range, count(wanted.id) AS source_rows, count(stored.id) AS index_rows,
       bool_and((wanted.id, wanted.description, wanted.value, wanted.ts, wanted.derived)
           IS NOT DISTINCT FROM
           (stored.id, stored.description, stored.value, stored.ts, stored.derived)) AS in_sync
FROM source_documents AS wanted FULL JOIN live_documents AS stored USING (id)
GROUP BY id_range
