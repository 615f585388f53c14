-- uses: timed_clicks
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY minute_start) AS in_minute FROM timed_clicks)
SELECT grain, date_trunc(grain, event_ts) AS window_start, count(*) AS click_count,
       count(DISTINCT product_id) AS product_count, max(in_minute) AS peak_minute_count
FROM counted, unnest(['minute', 'hour', 'day']) AS grains(grain)
GROUP BY ALL
