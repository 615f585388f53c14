-- uses: live_documents
SELECT id, description FROM live_documents WHERE list_has_any(tokens, ['kettle', 'lamp', 'bench'])
