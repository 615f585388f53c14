-- uses: product_hits
SELECT id, len([term FOR term IN tokens IF term IN ('product', 'steel', 'copper')]) AS occurrences
FROM product_hits
WHERE list_has_any(tokens, ['steel', 'copper'])
