-- uses: captured_entries
SELECT topic, row_key, log_pos, after_json AS row_json
FROM captured_entries AS entry
WHERE row_key IS NOT NULL AND op IN ('c', 'u', 'r', 'd')
  AND NOT EXISTS (
      FROM captured_entries WHERE op = 't' AND topic = entry.topic AND log_pos > entry.log_pos
  )
QUALIFY op <> 'd' AND row_number() OVER (PARTITION BY topic, row_key ORDER BY log_pos DESC) = 1
