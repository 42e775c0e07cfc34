-- Offset gaps and repeated rows per topic partition.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset,
  count(DISTINCT "offset")::BIGINT AS records,
  (max("offset") - min("offset") + 1 - count(DISTINCT "offset"))::BIGINT AS missing,
  (count(*) - count(DISTINCT "offset"))::BIGINT AS repeated_rows
FROM logs GROUP BY topic, "partition"
