-- uses: live_documents
SELECT id, list_contains(tokens, 'product') AS hit, description,
       if(hit, stored.value * 2, stored.value) AS value,
       if(hit, stored.value * 4, derived) AS derived,
       note
FROM live_documents AS stored
