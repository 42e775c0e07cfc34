-- Commits below the group's previous commit, with the distinct offsets they make it read again.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
),
pos AS (SELECT DISTINCT topic, "partition", "offset" FROM logs),
steps AS (
  SELECT group_id, topic, "partition", committed_at, committed_offset,
    lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition" ORDER BY committed_at, committed_offset) AS previous_offset
  FROM offset_commits
)
SELECT s.group_id, s.topic, s."partition", s.committed_at, s.previous_offset, s.committed_offset,
  (SELECT count(*) FROM pos p WHERE p.topic = s.topic AND p."partition" = s."partition"
     AND p."offset" >= s.committed_offset AND p."offset" < s.previous_offset)::BIGINT AS reread
FROM steps s WHERE s.committed_offset < s.previous_offset
