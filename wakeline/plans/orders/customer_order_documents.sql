-- uses: latest_customer_changes, live_orders
SELECT id, first_name, email,
       coalesce(list(order_id ORDER BY order_id) FILTER (order_id IS NOT NULL), []) AS order_ids,
       count(order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       max(order_date) AS last_order_date
FROM latest_customer_changes LEFT JOIN live_orders ON customer_id = id
WHERE op <> 'd'
GROUP BY id, first_name, email
