-- uses: timed_clicks
SELECT click_id, event_ts, minute_start AS window_start, minute_end AS window_end FROM timed_clicks
