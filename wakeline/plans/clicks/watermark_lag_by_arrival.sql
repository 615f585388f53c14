-- uses: timed_clicks
WITH arrivals AS (SELECT *, date_trunc('minute', arrival_ts) AS arrival_minute FROM timed_clicks),
marks AS (
    SELECT arrival_minute,
           max(max(event_ts)) OVER (ORDER BY arrival_minute) - INTERVAL 3 SECOND AS watermark_ts
    FROM arrivals
    GROUP BY arrival_minute
),
paired AS (SELECT *, lag(watermark_ts) OVER (ORDER BY arrival_minute) AS mark_before FROM marks)
SELECT arrival_minute, count(*) AS row_count, watermark_ts,
       floor((epoch_us(arrival_minute) - epoch_us(watermark_ts)) / 1000)::BIGINT + 60000 AS lag_ms,
       count(*) FILTER (minute_end <= mark_before) AS late_rows
FROM arrivals JOIN paired USING (arrival_minute)
GROUP BY arrival_minute, watermark_ts
