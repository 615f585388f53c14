-- uses: timed_clicks
SELECT minute_start AS window_start, minute_end AS window_end, count(*) AS click_count
FROM timed_clicks
WHERE arrival_ts < minute_end + INTERVAL 3 SECOND
GROUP BY minute_start, minute_end
QUALIFY max(max(event_ts)) OVER () >= minute_end + INTERVAL 3 SECOND
