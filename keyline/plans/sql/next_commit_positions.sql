-- Next read position per group, topic and partition holding records.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
, gt AS (SELECT DISTINCT group_id, topic FROM offset_commits),
ends AS (SELECT topic, "partition", max("offset") + 1 AS committed_offset FROM logs GROUP BY topic, "partition")
SELECT gt.group_id, gt.topic, ends."partition", ends.committed_offset FROM gt JOIN ends ON ends.topic = gt.topic
