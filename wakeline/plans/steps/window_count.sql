-- uses: timed_clicks
SELECT count(*) AS click_count FROM timed_clicks GROUP BY minute_start, product_id
