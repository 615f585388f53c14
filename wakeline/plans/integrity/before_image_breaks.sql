-- uses: customer_changes
WITH paired AS (
    SELECT *, lag(change) OVER (PARTITION BY id ORDER BY record_offset, partition_id) AS prior
    FROM customer_changes AS change
)
SELECT partition_id, record_offset, id, prior.record_offset AS previous_offset,
       array_to_string([
           name FOR name IN ['email', 'first_name', 'last_name']
           IF (before_image ->> name) IS DISTINCT FROM (prior.image ->> name)
       ], ',') AS fields
FROM paired
WHERE op IN ('u', 'd') AND before_image IS NOT NULL
  AND prior.op <> 'd' AND (pos = prior.pos) IS NOT TRUE
  AND fields <> ''
