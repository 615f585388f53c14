-- uses: source_documents
SELECT id, false AS is_deleted, description, value,
       strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS "timestamp", derived
FROM source_documents
