-- For input that arrives as one batch: only rows behind the initial watermark, 1970, are late.
-- uses: timed_clicks
SELECT minute_start AS window_start, minute_end AS window_end, product_id, count(*) AS click_count
FROM timed_clicks
WHERE minute_end > TIMESTAMP '1970-01-01'
  AND minute_end + INTERVAL 3 SECOND <= (SELECT max(event_ts) FROM timed_clicks)
GROUP BY ALL
