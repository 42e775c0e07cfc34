-- Each day's 20 words used far more often than in the seven days before, by log-likelihood ratio.
WITH r AS (
  SELECT DISTINCT "partition", "offset", value, "timestamp" FROM line_log WHERE topic = 'lines-raw' AND value IS NOT NULL
),
w AS (
  -- Bytes outside printable ASCII print as \xNN; every such byte is a word separator,
  -- except the two letters whose lower case is ASCII: U+0130 (C4 B0) and U+212A (E2 84 AA).
  SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day,
    unnest(regexp_extract_all(lower(regexp_replace(
      replace(replace(CAST(value AS VARCHAR), '\xC4\xB0', 'i '), '\xE2\x84\xAA', 'k'),
      '\\x[0-9A-F]{2}', ' ', 'g')), '[a-z0-9_]+')) AS word
  FROM r
),
d AS (SELECT day, word, count(*) AS n FROM w GROUP BY ALL),
t AS (SELECT day, sum(n) AS n FROM d GROUP BY day),
tb AS (SELECT t.day, any_value(t.n)::DOUBLE AS nn, sum(p.n)::DOUBLE AS bb FROM t JOIN t p ON p.day BETWEEN t.day - 7 AND t.day - 1 GROUP BY t.day),
c AS (
  SELECT d.day, d.word, any_value(d.n) AS n, coalesce(sum(p.n), 0)::BIGINT AS before
  FROM d LEFT JOIN d p ON p.word = d.word AND p.day BETWEEN d.day - 7 AND d.day - 1 GROUP BY d.day, d.word
),
s AS (
  SELECT day, word, n, before,
    2 * (n * ln(n / (nn * (n + before) / (nn + bb))) + CASE WHEN before > 0 THEN before * ln(before / (bb * (n + before) / (nn + bb))) ELSE 0 END) AS score
  FROM c JOIN tb USING (day) WHERE n / nn > before / bb
)
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY score DESC, encode(word)))::INT AS rank, word, n, before, score
FROM s QUALIFY rank <= 20
