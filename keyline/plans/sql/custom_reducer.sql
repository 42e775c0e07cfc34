-- Each key's counts folded in arrival order into a balance that never falls below zero.
WITH r AS (
  SELECT * FROM count_log
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
),
t AS (SELECT *, try(decode(value)) AS txt, try(decode(key)) AS key_text FROM r),
d AS (
  SELECT *,
    CASE
      WHEN value IS NULL OR octet_length(value) = 0 THEN 'empty'
      WHEN txt IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT' THEN 'invalid'
      WHEN NOT (json_keys(txt) = ['count'] OR len(json_keys(txt)) = 0) THEN 'invalid'
      WHEN json_type(txt, '$.count') IS NULL OR json_type(txt, '$.count') = 'NULL' THEN 'ok'
      WHEN json_type(txt, '$.count') IN ('BIGINT', 'UBIGINT')
           AND try_cast(json_extract_string(txt, '$.count') AS BIGINT) IS NOT NULL THEN 'ok'
      WHEN json_type(txt, '$.count') = 'DOUBLE'
           AND try_cast(trunc(try_cast(json_extract_string(txt, '$.count') AS DOUBLE)) AS BIGINT) IS NOT NULL THEN 'ok'
      WHEN json_type(txt, '$.count') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(txt, '$.count'), '-?[0-9]+')
           AND try_cast(json_extract_string(txt, '$.count') AS BIGINT) IS NOT NULL THEN 'ok'
      ELSE 'invalid'
    END AS status
  FROM t
),
c AS (
  SELECT *,
    CASE WHEN status = 'ok' AND json_type(txt, '$.count') IN ('BIGINT', 'UBIGINT', 'VARCHAR')
           THEN try_cast(json_extract_string(txt, '$.count') AS BIGINT)
         WHEN status = 'ok' AND json_type(txt, '$.count') = 'DOUBLE'
           THEN try_cast(trunc(try_cast(json_extract_string(txt, '$.count') AS DOUBLE)) AS BIGINT)
    END AS count
  FROM d
)
SELECT key_text AS key,
  list_reduce(list(count ORDER BY "partition", "offset"), lambda a, v: greatest(a + v, 0))::BIGINT AS value, count(*) AS records
FROM c WHERE status = 'ok' AND key IS NOT NULL AND count IS NOT NULL GROUP BY key_text
