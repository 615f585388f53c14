-- uses: source_documents, live_documents
SELECT id,
       CASE WHEN stored.id IS NULL THEN 'missing' WHEN wanted.id IS NULL THEN 'stray'
            ELSE 'stale' END AS problem,
       CASE WHEN problem = 'stale' THEN concat_ws(',',
           if(wanted.derived IS DISTINCT FROM stored.derived, 'derived', NULL),
           if(wanted.description IS DISTINCT FROM stored.description, 'description', NULL),
           if(wanted.ts IS DISTINCT FROM stored.ts, 'ts', NULL),
           if(wanted.value IS DISTINCT FROM stored.value, 'value', NULL)
       ) END AS fields
FROM source_documents AS wanted FULL JOIN live_documents AS stored USING (id)
WHERE fields IS DISTINCT FROM ''
