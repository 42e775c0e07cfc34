-- Topics holding records.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
SELECT DISTINCT topic FROM logs
