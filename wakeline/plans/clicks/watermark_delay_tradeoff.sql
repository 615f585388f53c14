-- uses: timed_clicks
WITH fronts AS (
    SELECT minute_end, max(event_ts) OVER (
        ORDER BY arrival_ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP
    ) AS front
    FROM timed_clicks
)
SELECT delay_seconds, count(minute_end) AS row_count,
       count(*) FILTER (minute_end + to_seconds(delay_seconds) <= front) AS dropped_rows,
       count(DISTINCT minute_end) FILTER (minute_end + to_seconds(delay_seconds) <= front)
           AS affected_windows
FROM unnest([0, 3, 30, 300, 3600]) AS delays(delay_seconds) LEFT JOIN fronts ON true
GROUP BY delay_seconds
