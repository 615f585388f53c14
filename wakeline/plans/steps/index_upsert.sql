-- uses: product_changes, live_documents
WITH upserts AS (
    SELECT id, description, value, ts, derived FROM product_changes
    WHERE op <> 'd'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_offset DESC, partition_id DESC) = 1
)
SELECT upserts.*, note FROM upserts LEFT JOIN live_documents USING (id)
UNION ALL
SELECT id, description, value, ts, derived, note FROM live_documents ANTI JOIN upserts USING (id)
