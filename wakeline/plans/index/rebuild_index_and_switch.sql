-- uses: source_documents, live_documents
SELECT source_documents.*, note FROM source_documents LEFT JOIN live_documents USING (id)
