-- uses: source_documents
SELECT id, strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_ts FROM source_documents
