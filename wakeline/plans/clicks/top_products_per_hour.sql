-- uses: timed_clicks, live_documents
WITH counts AS (
    SELECT date_trunc('hour', event_ts) AS window_start, product_id,
           count(DISTINCT click_id) AS click_count
    FROM timed_clicks
    WHERE product_id IS NOT NULL
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY click_count DESC, product_id)::INTEGER
           AS product_rank,
       product_id, click_count, description
FROM counts LEFT JOIN live_documents ON id = product_id
QUALIFY product_rank <= 5
