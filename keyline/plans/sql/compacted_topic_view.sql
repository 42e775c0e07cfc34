-- Newest record per key (bytes), tombstoned keys removed.
WITH r AS (
  SELECT * FROM count_log WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY "offset" DESC) AS rk FROM r)
SELECT key, value, "partition", "offset", "timestamp" FROM n WHERE rk = 1 AND value IS NOT NULL
