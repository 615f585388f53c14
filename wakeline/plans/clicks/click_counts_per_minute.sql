-- uses: timed_clicks
SELECT minute_start AS window_start, minute_end AS window_end, product_id, count(*) AS click_count
FROM timed_clicks
GROUP BY ALL
