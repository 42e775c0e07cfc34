-- Readings as JSON records: the busy member has the last of 12 partitions, other keys go by the sum of their bytes.
WITH p AS (
  SELECT reading_id, encode(member) AS key, encode('{"count":' || coalesce(count::VARCHAR, 'null') || '}') AS value, read_at,
    (CASE WHEN member IS NULL THEN 0 WHEN member = 'mbhq000001' THEN 11
      ELSE coalesce(list_sum(list_transform(range(0, octet_length(encode(member))), lambda i: ('0x' || substr(hex(encode(member)), (2 * i + 1)::INT, 2))::INT)), 0) % 11
    END)::INT AS "partition"
  FROM count_readings
)
SELECT reading_id, key, value, "partition", row_number() OVER (PARTITION BY "partition" ORDER BY read_at, reading_id) - 1 AS "offset" FROM p
