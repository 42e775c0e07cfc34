-- One row per log position.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType"
FROM logs QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
