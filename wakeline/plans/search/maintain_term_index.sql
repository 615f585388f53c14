-- uses: latest_product_changes
SELECT term, id, count(*) AS frequency
FROM (
    SELECT id, unnest(regexp_extract_all(lower(description), '[\pL\pM\pN_]+')) AS term
    FROM latest_product_changes
    WHERE op <> 'd'
)
GROUP BY term, id
