-- Rows, null keys, null values and value bytes per topic of the text log.
SELECT topic, count(*)::BIGINT AS records, count(*) FILTER (WHERE key IS NULL)::BIGINT AS null_keys,
  count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_values, coalesce(sum(octet_length(value)), 0)::BIGINT AS value_bytes
FROM line_log GROUP BY topic
