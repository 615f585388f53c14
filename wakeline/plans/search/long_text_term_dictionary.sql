WITH frequencies AS (
    SELECT doc_id, term, count(*) AS frequency
    FROM (
        SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\pM\pN_]+')) AS term
        FROM documents
    )
    GROUP BY doc_id, term
)
SELECT term, count(*) AS doc_count, sum(frequency)::BIGINT AS occurrences,
       max(frequency) AS max_frequency
FROM frequencies
GROUP BY term
