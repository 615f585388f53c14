-- uses: live_documents
SELECT id, is_deleted, description, value, iso_ts, derived, note FROM live_documents
