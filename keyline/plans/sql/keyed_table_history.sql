-- Values of each key by record time, each valid until the key's next record.
WITH r AS (
  SELECT DISTINCT key, value, "partition", "offset", "timestamp" FROM count_log WHERE key IS NOT NULL
),
newest AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY key, "timestamp" ORDER BY "offset" DESC) = 1
),
spans AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY key ORDER BY "timestamp") AS valid_to FROM newest
)
SELECT key, value, "partition", "offset", "timestamp" AS valid_from, valid_to FROM spans WHERE value IS NOT NULL
