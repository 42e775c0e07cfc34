-- Every record once, numbered from 0 in its partition.
SELECT key, value, topic, "partition", row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") - 1 AS "offset",
  "timestamp", "timestampType", "offset" AS source_offset
FROM (
  SELECT DISTINCT * FROM (SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log)
)
