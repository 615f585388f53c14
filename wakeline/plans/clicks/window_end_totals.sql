-- uses: timed_clicks
SELECT two_second_start + INTERVAL 1999 MILLISECOND AS result_ts, count(*) AS event_count,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM timed_clicks
GROUP BY ALL
