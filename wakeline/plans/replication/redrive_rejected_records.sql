-- uses: product_payloads
SELECT partition_id, record_offset, op, id, description, value,
       row_number() OVER (PARTITION BY id ORDER BY record_offset DESC, partition_id DESC) = 1
           AS applied
FROM product_payloads
WHERE flaw IS NULL
QUALIFY is_bare
