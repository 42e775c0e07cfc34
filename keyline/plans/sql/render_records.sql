-- Page views as compact JSON leaving out null fields.
SELECT viewtime, userid, pageid,
  '{' || concat_ws(',',
    CASE WHEN viewtime IS NOT NULL THEN '"viewtime":' || CAST(viewtime AS VARCHAR) END,
    CASE WHEN userid IS NOT NULL THEN '"userid":' || to_json(userid) END,
    CASE WHEN pageid IS NOT NULL THEN '"pageid":' || to_json(pageid) END) || '}' AS text
FROM page_views
