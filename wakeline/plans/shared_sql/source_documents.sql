-- The document that each row of the product table should have.
SELECT id, description, value, make_timestamp(epoch_us(ts) - epoch_us(ts) % 1000) AS ts,
       value * 2 AS derived
FROM product_rows
