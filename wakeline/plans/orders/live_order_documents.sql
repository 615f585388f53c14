-- uses: latest_product_changes, live_orders
WITH products AS (
    SELECT id, op <> 'd' AS is_live, description, value FROM latest_product_changes
    UNION ALL
    SELECT id, true, description, value FROM product_rows ANTI JOIN latest_product_changes USING (id)
)
SELECT order_id, product_id, quantity,
       CASE is_live WHEN true THEN 'live' WHEN false THEN 'deleted' ELSE 'unknown' END
           AS product_status,
       if(is_live, description, NULL) AS description, if(is_live, value, NULL) AS value
FROM live_orders LEFT JOIN products ON product_id = id
