-- uses: typed_patches, live_documents
WITH writes AS (
    SELECT doc_id AS id, patch_seq::HUGEINT AS place, is_deleted IS TRUE AS deletes,
           json_keys(patch) AS named, description, value, ts, derived, note
    FROM typed_patches
    WHERE status = 'ok'
    UNION ALL
    SELECT id, -1e30::HUGEINT, false, ['description', 'value', 'timestamp', 'derived', 'note'],
           description, value, ts, derived, note
    FROM live_documents
),
since_last_delete AS (
    SELECT * FROM writes QUALIFY NOT bool_or(deletes) OVER (PARTITION BY id ORDER BY place DESC)
)
SELECT id,
       arg_max_null(description, place) FILTER ('description' IN named) AS description,
       arg_max_null(value, place) FILTER ('value' IN named) AS value,
       arg_max_null(ts, place) FILTER ('timestamp' IN named) AS ts,
       arg_max_null(derived, place) FILTER ('derived' IN named) AS derived,
       arg_max_null(note, place) FILTER ('note' IN named) AS note
FROM since_last_delete
GROUP BY id
