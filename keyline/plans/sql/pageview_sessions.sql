-- Visits of each user: a view more than 30 minutes after the one before opens a new visit.
WITH v AS (
  SELECT DISTINCT viewtime, userid, pageid FROM page_views WHERE viewtime IS NOT NULL AND userid IS NOT NULL
),
gaps AS (
  SELECT *, coalesce(viewtime - lag(viewtime) OVER (PARTITION BY userid ORDER BY viewtime) > 1800000, true) AS opens FROM v
),
numbered AS (
  SELECT *, count_if(opens) OVER (PARTITION BY userid ORDER BY viewtime, opens DESC, pageid ROWS UNBOUNDED PRECEDING) AS visit FROM gaps
)
SELECT userid, min(viewtime) AS session_start, max(viewtime) AS session_end, count(*) AS views, count(DISTINCT pageid) AS pages
FROM numbered GROUP BY userid, visit
