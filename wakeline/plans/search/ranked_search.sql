-- uses: query_matches
WITH lengths AS (
    SELECT id, len(tokens) AS length, count(*) OVER () AS total, avg(len(tokens)) OVER () AS mean
    FROM live_documents
    WHERE len(tokens) > 0
),
frequencies AS (
    SELECT id, term, count(*) AS f, count(*) OVER (PARTITION BY term) AS holders
    FROM document_tokens
    GROUP BY id, term
),
scores AS (
    SELECT query_id, id,
           sum(ln(1 + (total - holders + 0.5) / (holders + 0.5))
               * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean))) AS score
    FROM query_matches
    JOIN lengths USING (id)
    JOIN frequencies USING (id)
    SEMI JOIN query_terms USING (query_id, term)
    GROUP BY query_id, id
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id)::INTEGER
           AS hit_rank,
       id, score
FROM scores
QUALIFY hit_rank <= 10
