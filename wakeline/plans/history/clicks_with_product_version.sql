-- uses: clicks, product_commits
WITH first_arrivals AS (
    SELECT * FROM clicks QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY arrival_ts) = 1
),
versions AS (
    SELECT id, lsn, commit_ts, op, description, value FROM product_commits
    UNION ALL
    SELECT id, NULL, '-infinity'::TIMESTAMP, 'r', description, value FROM product_rows
)
SELECT click_id, product_id, event_ts,
       CASE WHEN op IS NULL THEN 'unknown' WHEN op = 'd' THEN 'deleted' ELSE 'live' END AS status,
       if(op = 'd', NULL, description) AS description,
       if(op = 'd', NULL, value) AS value
FROM first_arrivals LEFT JOIN versions ON id = product_id AND commit_ts <= event_ts
WHERE product_id IS NOT NULL AND event_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY lsn DESC NULLS LAST) = 1
