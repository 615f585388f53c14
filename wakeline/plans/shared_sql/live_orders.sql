-- The orders that exist after all changes.
SELECT order_id, unnest(after_row)
FROM (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_pos DESC) = 1
)
WHERE op <> 'd' AND after_row IS NOT NULL
