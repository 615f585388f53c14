-- The live documents of the given index, with their tokens.
SELECT * REPLACE (ts AT TIME ZONE 'UTC' AS ts),
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ') AS iso_ts,
       regexp_extract_all(lower(coalesce(description, '')), '[\pL\pM\pN_]+') AS tokens
FROM index_docs
WHERE is_deleted IS NOT TRUE
