-- Keys whose newest value differs from their newest one below the group's saved positions.
WITH p AS (
  SELECT topic, "partition", committed_offset FROM offset_commits WHERE group_id = 'json-sum-app'
  QUALIFY row_number() OVER (PARTITION BY topic, "partition" ORDER BY committed_at DESC, committed_offset DESC) = 1
),
r AS (
  SELECT DISTINCT key, value, c."partition", "offset", coalesce("offset" < committed_offset, false) AS was_read
  FROM count_log c LEFT JOIN p ON p.topic = c.topic AND p."partition" = c."partition" WHERE key IS NOT NULL
),
n AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1),
o AS (SELECT * FROM r WHERE was_read QUALIFY row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) = 1)
SELECT n.key, CASE WHEN o.value IS NULL THEN 'insert' WHEN n.value IS NULL THEN 'delete' ELSE 'update' END AS change,
  o.value AS old_value, n.value AS new_value, n."partition", n."offset"
FROM n LEFT JOIN o ON o.key = n.key WHERE n.value IS DISTINCT FROM o.value
