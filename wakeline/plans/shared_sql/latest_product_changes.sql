-- Each product's last change in topic order.
-- uses: product_changes
SELECT * FROM product_changes
QUALIFY row_number() OVER (PARTITION BY id ORDER BY record_offset DESC, partition_id DESC) = 1
