-- uses: latest_product_changes, typed_patches
WITH notes AS (
    SELECT doc_id AS id, arg_max_null(note, patch_seq) AS note
    FROM typed_patches
    WHERE json_type(patch, '$.note') IN ('VARCHAR', 'NULL')
      AND NOT EXISTS (FROM product_changes WHERE id = doc_id AND op = 'd' AND broker_ts >= sent_ts)
    GROUP BY doc_id
)
SELECT id, description, value, derived, note
FROM latest_product_changes LEFT JOIN notes USING (id)
WHERE op <> 'd'
