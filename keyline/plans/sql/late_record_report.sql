-- Late records per topic partition and the largest lateness in milliseconds.
WITH logs AS (
  SELECT * FROM count_log UNION ALL SELECT * FROM line_log UNION ALL SELECT * FROM avro_log
)
, r AS (
  SELECT * FROM logs QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
s AS (
  SELECT topic, "partition", epoch_us("timestamp") AS ts,
    max(epoch_us("timestamp")) OVER (PARTITION BY topic, "partition" ORDER BY "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
  FROM r
)
SELECT topic, "partition", count(*)::BIGINT AS records,
  count(*) FILTER (WHERE ts < before)::BIGINT AS late,
  coalesce(max(CASE WHEN ts < before THEN (before - ts) // 1000 END), 0)::BIGINT AS max_lateness_ms
FROM s GROUP BY topic, "partition"
