-- The click rows that have an event time, with the starts of their windows.
-- uses: clicks
SELECT *, date_trunc('minute', event_ts) AS minute_start,
       minute_start + INTERVAL 1 MINUTE AS minute_end,
       time_bucket(INTERVAL 2 SECOND, event_ts) AS two_second_start
FROM clicks
WHERE event_ts IS NOT NULL
