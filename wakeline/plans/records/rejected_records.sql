-- uses: product_payloads
SELECT partition_id, record_offset,
       CASE WHEN NOT is_object THEN 'malformed' WHEN is_bare THEN 'missing_payload' ELSE flaw END
           AS reason,
       record_key, record_value
FROM product_payloads
WHERE reason IS NOT NULL
