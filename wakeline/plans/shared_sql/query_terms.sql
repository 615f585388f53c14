-- Every term of every clause of the saved queries.
SELECT query_id, clause_count, clause_number, unnest(clause) AS term
FROM (
    SELECT query_id, len(clauses) AS clause_count, unnest(clauses) AS clause,
           generate_subscripts(clauses, 1) AS clause_number
    FROM saved_queries
)
