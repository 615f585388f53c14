-- uses: live_documents
SELECT product_id AS id, stored.id IS NOT NULL AS found, description, value, derived
FROM (SELECT DISTINCT product_id FROM click_log WHERE product_id IS NOT NULL)
LEFT JOIN live_documents AS stored ON stored.id = product_id
