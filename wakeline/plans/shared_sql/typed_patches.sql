-- Every patch with its fields converted; a field that does not fit is null and is a `misfit`.
WITH parsed AS (
    SELECT patch_seq, doc_id, sent_ts AT TIME ZONE 'UTC' AS sent_ts,
           CASE WHEN json_valid(patch_json) THEN patch_json::JSON END AS patch,
           patch ->> '$.timestamp' AS time_text
    FROM doc_patches
),
converted AS (
    SELECT *,
           CASE WHEN json_type(patch, '$.is_deleted') = 'BOOLEAN'
                THEN (patch ->> '$.is_deleted') = 'true' END AS is_deleted,
           CASE WHEN json_type(patch, '$.description') = 'VARCHAR'
                THEN patch ->> '$.description' END AS description,
           CASE WHEN json_type(patch, '$.note') = 'VARCHAR' THEN patch ->> '$.note' END AS note,
           CASE WHEN regexp_full_match((patch -> '$.value')::VARCHAR, '"-?\d+(\.\d+)?"|-?\d.*')
                THEN try_cast(patch ->> '$.value' AS DOUBLE) END AS value,
           CASE WHEN regexp_full_match((patch -> '$.derived')::VARCHAR, '"-?\d+(\.\d+)?"|-?\d.*')
                THEN try_cast(patch ->> '$.derived' AS DOUBLE) END AS derived,
           CASE WHEN json_type(patch, '$.timestamp') LIKE '%BIGINT'
                    THEN make_timestamp(try_cast(time_text AS BIGINT) * 1000)
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\d(T\d\d:\d\d[\d:.]*)?')
                    THEN try_cast(time_text AS TIMESTAMP)
                WHEN regexp_full_match(time_text, '\d{4}-\d\d-\d\dT[\d:.]+(Z|[+-][\d:]+)')
                    THEN try_cast(time_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
           END AS ts
    FROM parsed
)
SELECT *,
       CASE WHEN derived IS NULL AND (patch ->> '$.derived') IS NOT NULL THEN 'derived'
            WHEN description IS NULL AND (patch ->> '$.description') IS NOT NULL THEN 'description'
            WHEN is_deleted IS NULL AND (patch ->> '$.is_deleted') IS NOT NULL THEN 'is_deleted'
            WHEN note IS NULL AND (patch ->> '$.note') IS NOT NULL THEN 'note'
            WHEN ts IS NULL AND time_text IS NOT NULL THEN 'timestamp'
            WHEN value IS NULL AND (patch ->> '$.value') IS NOT NULL THEN 'value'
       END AS misfit,
       CASE WHEN doc_id IS NULL THEN 'missing_id'
            WHEN json_type(patch) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN misfit IS NOT NULL THEN 'bad_field'
            ELSE 'ok'
       END AS status
FROM converted
