-- uses: typed_patches
SELECT DISTINCT patch_seq, doc_id, status, if(status = 'bad_field', misfit, NULL) AS bad_field,
       if(status = 'ok', is_deleted, NULL) AS is_deleted,
       if(status = 'ok', description, NULL) AS description,
       if(status = 'ok', value, NULL) AS value,
       if(status = 'ok', ts, NULL) AS ts,
       if(status = 'ok', derived, NULL) AS derived,
       if(status = 'ok', note, NULL) AS note
FROM typed_patches
