-- uses: timed_clicks
SELECT click_id, event_ts, two_second_start AS window_start,
       two_second_start + INTERVAL 1999 MILLISECOND AS window_last,
       (epoch_us(event_ts) - epoch_us(two_second_start)) // 1000 - 1999 AS lag_ms
FROM timed_clicks
