-- Profiles whose latest fetch failed or whose location changed between good fetches; DuckDB over the landing tables.
WITH d AS (
  SELECT doc_id, login, fetched_at,
    coalesce((status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
      AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.login') NOT IN ('NULL'), false), false) AS good,
    body
  FROM (SELECT DISTINCT doc_id, login, file_name, fetched_at, status, body FROM user_docs)
  WHERE login IS NOT NULL),
f AS (SELECT doc_id, login, fetched_at, good, CASE WHEN good THEN json_extract_string(body, '$.location') END AS location FROM d),
lastdoc AS (
  SELECT login, fetched_at AS last_fetched_at, NOT good AS last_fetch_failed FROM (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC NULLS LAST, doc_id DESC) AS rn FROM f)
  WHERE rn = 1),
firstgood AS (
  SELECT login, location AS first_location FROM (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY fetched_at ASC NULLS FIRST, doc_id ASC) AS rn FROM f WHERE good)
  WHERE rn = 1),
lastgood AS (
  SELECT login, location AS last_location FROM (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC NULLS LAST, doc_id DESC) AS rn FROM f WHERE good)
  WHERE rn = 1),
counts AS (
  SELECT login, count(*) FILTER (WHERE good) AS good_fetches, count(*) FILTER (WHERE NOT good) AS failed_fetches,
    count(DISTINCT location) FILTER (WHERE good) + max(CASE WHEN good AND location IS NULL THEN 1 ELSE 0 END) AS locations
  FROM f GROUP BY login)
SELECT login, good_fetches, failed_fetches, last_fetched_at, last_fetch_failed, locations > 1 AS location_changed,
  first_location, last_location
FROM counts JOIN lastdoc USING (login) JOIN firstgood USING (login) JOIN lastgood USING (login)
WHERE good_fetches > 0 AND (last_fetch_failed OR locations > 1)
