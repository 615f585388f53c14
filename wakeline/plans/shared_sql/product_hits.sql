-- The live documents that mention "product".
-- uses: live_documents
SELECT * FROM live_documents WHERE list_contains(tokens, 'product')
