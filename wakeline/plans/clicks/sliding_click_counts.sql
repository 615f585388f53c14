-- uses: timed_clicks
SELECT minute_start - to_minutes(back) AS window_start,
       minute_start + to_minutes(5 - back) AS window_end, channel, count(*) AS click_count
FROM timed_clicks, range(5) AS slides(back)
GROUP BY ALL
