-- Stored count-log rows with keys as text.
SELECT try(decode(key)) AS key_text, value, topic, "partition", "offset", "timestamp", "timestampType" FROM count_log
