-- uses: product_commits
WITH slow AS (
    SELECT id, commit_ts, epoch_us(broker_ts) // 1000 - commit_ms AS latency_ms,
           commit_ms - lag(commit_ms) OVER (ORDER BY commit_ms) > 600000 AS opens
    FROM product_commits
    WHERE latency_ms > 60000
)
SELECT min(commit_ts) AS stall_start, max(commit_ts) AS stall_end, count(*) AS slow_changes,
       count(DISTINCT id) AS product_count, max(latency_ms) AS max_latency_ms
FROM (SELECT *, count(*) FILTER (opens) OVER (ORDER BY commit_ts) AS stall FROM slow)
GROUP BY stall
