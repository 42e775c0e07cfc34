-- One row per case-preserved token with the record's text key.
WITH r AS (
  SELECT * FROM line_log
  WHERE topic = 'lines-raw' AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
l AS (
  -- Bytes outside printable ASCII print as \xNN; each one is a separator of case-preserved tokens.
  SELECT "partition", "offset", key, regexp_replace(CAST(value AS VARCHAR), '\\x[0-9A-F]{2}', ' ', 'g') AS t FROM r
),
k AS (
  SELECT "partition", "offset", key,
    CASE WHEN t = '' THEN ['']
         WHEN regexp_matches(t, '^[^A-Za-z0-9_]+[A-Za-z0-9_]') THEN list_concat([''], regexp_extract_all(t, '[A-Za-z0-9_]+'))
         ELSE regexp_extract_all(t, '[A-Za-z0-9_]+') END AS tokens
  FROM l
)
SELECT try(decode(key)) AS key, "partition", "offset", unnest(range(len(tokens)))::INTEGER AS pos, unnest(tokens) AS token FROM k
