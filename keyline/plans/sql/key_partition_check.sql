-- Keys found in more than one partition of a topic.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
SELECT topic, key, count(DISTINCT "partition")::INTEGER AS partitions
FROM logs WHERE key IS NOT NULL GROUP BY topic, key HAVING count(DISTINCT "partition") >= 2
