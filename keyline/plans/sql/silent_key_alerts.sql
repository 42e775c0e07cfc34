-- Times after which a key sent nothing for 48 hours of record time, and when it came back.
WITH r AS (
  SELECT DISTINCT try(decode(key)) AS key, "timestamp" AS t FROM count_log WHERE key IS NOT NULL
),
s AS (SELECT key, t, lead(t) OVER (PARTITION BY key ORDER BY t) AS resumed_at FROM r)
SELECT key, t AS last_seen, t + INTERVAL 48 HOUR AS alert_at, resumed_at
FROM s WHERE (resumed_at IS NULL OR resumed_at > t + INTERVAL 48 HOUR) AND t + INTERVAL 48 HOUR < (SELECT max("timestamp") FROM count_log)
