-- Page views as JSON objects writing every field.
SELECT viewtime, userid, pageid,
  '{"viewtime":' || coalesce(CAST(viewtime AS VARCHAR), 'null') || ',"userid":' || coalesce(to_json(userid), 'null')
  || ',"pageid":' || coalesce(to_json(pageid), 'null') || '}' AS json
FROM page_views
