-- Every token of every live document, with its position from 0.
-- uses: live_documents
SELECT id, unnest(tokens) AS term, (generate_subscripts(tokens, 1) - 1)::INTEGER AS position
FROM live_documents
