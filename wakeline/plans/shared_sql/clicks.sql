-- All click rows, with their times in UTC.
SELECT * REPLACE (event_ts AT TIME ZONE 'UTC' AS event_ts,
                  arrival_ts AT TIME ZONE 'UTC' AS arrival_ts)
FROM click_log
