-- uses: product_operations
SELECT date_trunc('minute', broker_ts) AS window_start, operation, count(*) AS record_count
FROM product_operations
GROUP BY ALL
