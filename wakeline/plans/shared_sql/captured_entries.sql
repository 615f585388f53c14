-- The distinct log entries of the captured schema and database, with their topics.
SELECT DISTINCT *,
       concat_ws('.', server_name, if(connector = 'mysql', source_db, source_schema), source_table)
           AS topic
FROM server_log
WHERE source_table IS NOT NULL
  AND (connector = 'postgresql' AND source_schema = 'public'
       OR connector = 'mysql' AND source_db = 'inventory')
