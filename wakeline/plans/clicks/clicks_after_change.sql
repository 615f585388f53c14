-- uses: product_changes, timed_clicks
SELECT partition_id, record_offset, id, broker_ts, count(event_ts) AS click_count
FROM product_changes
LEFT JOIN timed_clicks
    ON product_id = id AND event_ts >= broker_ts AND event_ts < broker_ts + INTERVAL 10 MINUTE
WHERE op IN ('c', 'u')
GROUP BY ALL
