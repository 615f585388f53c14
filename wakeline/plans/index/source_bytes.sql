-- uses: live_documents, number_texts
WITH json_numbers AS (
    SELECT number, if(isfinite(number), text, '"' || text || '"') AS text FROM number_texts
)
SELECT id,
       strlen(concat(
           '{"id":', to_json(id),
           ',"is_deleted":', coalesce(is_deleted::VARCHAR, 'null'),
           ',"description":', coalesce(to_json(description), 'null'),
           ',"value":', coalesce(v.text, 'null'),
           ',"timestamp":', coalesce(to_json(iso_ts), 'null'),
           ',"derived":', coalesce(d.text, 'null'),
           ',"note":' || to_json(note)::VARCHAR, '}'
       )) AS source_bytes
FROM live_documents
LEFT JOIN json_numbers AS v ON v.number = value
LEFT JOIN json_numbers AS d ON d.number = derived
