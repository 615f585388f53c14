SELECT id, value, value * 2 AS derived FROM product_rows
