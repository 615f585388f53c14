-- uses: clicks
SELECT click_id, product_id, visitor_id, channel, event_ts, arrival_ts
FROM clicks
QUALIFY row_number() OVER (PARTITION BY click_id ORDER BY arrival_ts) = 1
