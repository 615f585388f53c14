-- uses: timed_clicks
SELECT two_second_start + INTERVAL 1999 MILLISECOND AS result_ts, channel, count(*) AS click_count
FROM timed_clicks
GROUP BY ALL
