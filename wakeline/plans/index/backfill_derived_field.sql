-- uses: live_documents
SELECT id, value, derived AS old_derived, value * 2 AS new_derived
FROM live_documents
WHERE derived IS DISTINCT FROM value * 2
