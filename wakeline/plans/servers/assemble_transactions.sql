SELECT server_name, tx_id, count(DISTINCT log_pos) AS entry_count, max(tx_size) AS expected,
       entry_count >= expected AS complete, min(log_pos) AS first_pos, max(log_pos) AS last_pos,
       max(commit_ts) AT TIME ZONE 'UTC' AS commit_ts
FROM server_log
GROUP BY server_name, tx_id
