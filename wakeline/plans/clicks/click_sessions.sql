-- uses: timed_clicks
WITH marked AS (
    SELECT visitor_id, event_ts,
           event_ts - lag(event_ts) OVER (PARTITION BY visitor_id ORDER BY event_ts)
               > INTERVAL 30 MINUTE AS opens
    FROM timed_clicks
    WHERE visitor_id IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor_id ORDER BY event_ts) AS session
    FROM marked
)
SELECT visitor_id, min(event_ts) AS session_start, max(event_ts) AS last_event_ts,
       count(*) AS click_count
FROM numbered
GROUP BY visitor_id, session
