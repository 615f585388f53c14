-- uses: live_orders
SELECT product_id, count(*) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       count(DISTINCT customer_id) AS customer_count
FROM live_orders
GROUP BY product_id
