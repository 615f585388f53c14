-- uses: latest_customer_changes
SELECT customers.id, field.key AS field_name, field.value ->> '$' AS field_value
FROM latest_customer_changes AS customers, json_each(image) AS field
WHERE op <> 'd' AND field.key <> 'id' AND field.type IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'BOOLEAN')
