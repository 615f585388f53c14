-- uses: product_hits, number_texts
WITH texts AS (
    SELECT id, concat(id, is_deleted, description, v.text, iso_ts, d.text, note) AS text
    FROM product_hits
    LEFT JOIN number_texts AS v ON v.number = value
    LEFT JOIN number_texts AS d ON d.number = derived
)
SELECT id, length(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '..', 'g')) AS document_size
FROM texts
