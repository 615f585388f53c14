-- uses: live_documents
SELECT id, is_deleted, description, value, ts, derived, note FROM live_documents
