-- The distinct records of the customer topic, with their envelope if it is valid JSON.
SELECT * REPLACE (broker_ts AT TIME ZONE 'UTC' AS broker_ts),
       CASE WHEN json_valid(record_value) THEN record_value::JSON END AS envelope
FROM (SELECT DISTINCT * FROM customer_topic)
