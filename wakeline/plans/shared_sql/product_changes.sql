-- The usable product changes, with the fields that their documents derive.
-- uses: product_payloads
SELECT *, make_timestamp(timestamp_us - timestamp_us % 1000) AS ts, value * 2 AS derived,
       CASE WHEN op = 'd' THEN 'delete' ELSE 'upsert' END AS write_action
FROM product_payloads
WHERE flaw IS NULL AND NOT is_bare
