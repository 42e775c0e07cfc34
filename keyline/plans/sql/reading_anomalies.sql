-- Readings more than ten times the usual distance away from the median of the member's 30 readings before.
WITH b AS (
  SELECT reading_id, member, read_at, count,
    list(count) OVER (PARTITION BY member ORDER BY read_at, reading_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS before
  FROM count_readings WHERE member IS NOT NULL AND count IS NOT NULL
),
m AS (SELECT *, list_median(before)::DOUBLE AS median FROM b WHERE len(before) >= 10),
s AS (SELECT *, list_median(list_transform(before, lambda x: abs(x - median)))::DOUBLE AS spread FROM m)
SELECT reading_id, member, read_at, count, median, spread FROM s WHERE abs(count - median) > 10 * spread
