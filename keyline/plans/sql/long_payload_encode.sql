-- Counts as 8-byte big-endian two's complement payloads.
SELECT reading_id, CASE WHEN count IS NOT NULL THEN from_hex(printf('%016x', count)) END AS value FROM count_readings
