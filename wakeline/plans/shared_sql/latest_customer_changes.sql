-- Each customer's last change in topic order.
-- uses: customer_changes
SELECT * FROM customer_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_offset DESC, partition_id DESC) = 1
