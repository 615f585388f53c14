-- How each number in the index is spelled: plainly, or like 5.0E-4 if very small or large.
WITH numbers AS (SELECT value AS number FROM index_docs UNION SELECT derived FROM index_docs),
spellings AS (
    SELECT number, printf('%.' || decimals || 'E', number) AS text, decimals
    FROM numbers, range(1, 17) AS precisions(decimals)
)
SELECT number,
       CASE WHEN isnan(number) THEN 'NaN'
            WHEN isinf(number) THEN replace(number::VARCHAR, 'inf', 'Infinity')
            WHEN number = 0 OR (abs(number) >= 0.001 AND abs(number) < 1e7) THEN number::VARCHAR
            ELSE regexp_replace(arg_min(text, decimals), 'E\+?(-?)0*', 'E\1')
       END AS text
FROM spellings
WHERE text::DOUBLE = number
GROUP BY number
