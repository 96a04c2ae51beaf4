-- Distinct profile locations with their gazetteer match; DuckDB over the landing tables.
WITH profiles AS (
  SELECT login, doc_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM (SELECT DISTINCT doc_id, login, file_name, fetched_at, status, body FROM user_docs)
    WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.login') <> 'NULL', false)) WHERE rn = 1)SELECT l.location, g.place, g.lat, g.lon, g.region
FROM (SELECT DISTINCT json_extract_string(body, '$.location') AS location FROM profiles) l
LEFT JOIN gazetteer g ON g.place = lower(regexp_replace(l.location, '^\s+|\s+$', '', 'g'))
WHERE l.location IS NOT NULL
