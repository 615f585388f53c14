-- uses: latest_customer_changes
SELECT id::VARCHAR AS id, first_name, last_name, email FROM latest_customer_changes WHERE op <> 'd'
