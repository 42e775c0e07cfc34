-- Records of the json-sum-app group's topics at or after its saved positions (earliest reset).
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
, mine AS (SELECT * FROM offset_commits WHERE group_id = 'json-sum-app'),
latest AS (
  SELECT topic, "partition", arg_max(committed_offset, (committed_at, committed_offset)) AS start
  FROM mine GROUP BY topic, "partition"
),
parts AS (
  SELECT topic, "partition", min("offset") AS first_offset FROM logs
  WHERE topic IN (SELECT topic FROM mine) GROUP BY topic, "partition"
),
starts AS (
  SELECT p.topic, p."partition", coalesce(l.start, p.first_offset) AS start
  FROM parts p LEFT JOIN latest l ON l.topic = p.topic AND l."partition" = p."partition"
),
r AS (
  SELECT g.* FROM logs g JOIN starts s ON s.topic = g.topic AND s."partition" = g."partition" AND g."offset" >= s.start
  QUALIFY row_number() OVER (PARTITION BY g.topic, g."partition", g."offset" ORDER BY g."offset") = 1
)
SELECT topic, "partition", "offset", key, value, "timestamp" FROM r
