-- uses: product_hits
SELECT id, description FROM product_hits WHERE list_contains(tokens, 'steel')
