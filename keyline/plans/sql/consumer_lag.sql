-- Saved position, log end and records left per committed group partition.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
, latest AS (
  SELECT group_id, topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS committed_offset
  FROM offset_commits GROUP BY group_id, topic, "partition"
),
pos AS (SELECT DISTINCT topic, "partition", "offset" FROM logs),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM pos GROUP BY topic, "partition")
SELECT l.group_id, l.topic, l."partition", l.committed_offset, e.end_offset,
  (SELECT count(*) FROM pos p WHERE p.topic = l.topic AND p."partition" = l."partition" AND p."offset" >= l.committed_offset)::BIGINT AS lag
FROM latest l LEFT JOIN ends e ON e.topic = l.topic AND e."partition" = l."partition"
