-- uses: latest_customer_changes, live_orders
SELECT order_id, customer_id,
       CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN id IS NULL THEN 'unknown_customer'
            WHEN op = 'd' THEN 'deleted_customer' END AS problem
FROM live_orders LEFT JOIN latest_customer_changes ON id = customer_id
WHERE problem IS NOT NULL
