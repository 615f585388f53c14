-- uses: product_hits
SELECT ahead // 100 + 1 AS page_number, (ahead % 100 + 1)::INTEGER AS page_slot,
       id, description, value
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS ahead FROM product_hits)
