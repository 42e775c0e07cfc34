-- Lower-cased word counts per input partition.
WITH r AS (
  SELECT * FROM line_log
  WHERE topic = 'lines-raw' AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
l AS (
  -- Bytes outside printable ASCII print as \xNN; every such byte is a word separator,
  -- except the two letters whose lower case is ASCII: U+0130 (C4 B0) and U+212A (E2 84 AA).
  SELECT "partition", "offset",
    lower(regexp_replace(
      replace(replace(CAST(value AS VARCHAR), '\xC4\xB0', 'i '), '\xE2\x84\xAA', 'k'),
      '\\x[0-9A-F]{2}', ' ', 'g')) AS t
  FROM r
),
k AS (
  SELECT "partition", "offset",
    CASE WHEN t = '' THEN ['']
         WHEN regexp_matches(t, '^[^A-Za-z0-9_]+[A-Za-z0-9_]') THEN list_concat([''], regexp_extract_all(t, '[A-Za-z0-9_]+'))
         ELSE regexp_extract_all(t, '[A-Za-z0-9_]+') END AS tokens
  FROM l
),
w AS (SELECT "partition", "offset", unnest(tokens) AS word, unnest(range(len(tokens)))::INTEGER AS pos FROM k)
SELECT "partition", word, count(*)::BIGINT AS n FROM w GROUP BY "partition", word
