-- Records and offset range per topic partition.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
SELECT topic, "partition", count(DISTINCT "offset")::BIGINT AS records, min("offset") AS first_offset, max("offset") AS last_offset
FROM logs GROUP BY topic, "partition"
