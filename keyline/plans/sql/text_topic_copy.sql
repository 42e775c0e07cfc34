-- Every plain-text record once, bytes unchanged, in the output topic.
SELECT key, value, 'lines-copy' AS topic, "partition", "offset", "timestamp"
FROM line_log WHERE topic = 'lines-raw'
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1
