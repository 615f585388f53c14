-- uses: product_commits
WITH turns AS (
    SELECT * FROM product_commits
    WINDOW in_log AS (PARTITION BY id ORDER BY lsn)
    QUALIFY op = 'd'
         OR lag(op, 1, 'd') OVER in_log = 'd'
         OR lag((description, value, timestamp_us)) OVER in_log
                IS DISTINCT FROM (description, value, timestamp_us)
)
SELECT id, count(*) FILTER (op <> 'd') OVER in_log AS version_number, description, value,
       commit_ts AS valid_from, lead(commit_ts) OVER in_log AS valid_to,
       valid_to IS NULL AS is_current
FROM turns
WINDOW in_log AS (PARTITION BY id ORDER BY lsn)
QUALIFY op <> 'd'
