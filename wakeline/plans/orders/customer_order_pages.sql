-- uses: live_orders
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_id) - 1 AS ahead
    FROM live_orders
    WHERE customer_id IS NOT NULL
)
SELECT customer_id, ahead // 100 + 1 AS page_number, list(order_id ORDER BY order_id) AS order_ids,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity
FROM placed
GROUP BY ALL
