-- One row per profile with display name and gazetteer coordinates; DuckDB over the landing tables.
WITH d AS (SELECT DISTINCT doc_id, login, file_name, fetched_at, status, body FROM user_docs),
good AS (
  SELECT * FROM d
  WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.login') <> 'NULL', false)
),
snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM good)
  WHERE rn = 1
),
p AS (
  SELECT json_extract_string(body, '$.login') AS user_login,
    json_extract_string(body, '$.name') AS name,
    json_extract_string(body, '$.email') AS email,
    json_extract_string(body, '$.company') AS company,
    json_extract_string(body, '$.location') AS location,
    TRY_CAST(json_extract_string(body, '$.followers') AS BIGINT) AS followers
  FROM snap
)
SELECT user_login, name, email, company,
  coalesce(name, 'None') || ' (' || coalesce(company, 'None') || ')' AS name_company,
  location, g.lat AS location_lat, g.lon AS location_lon, followers
FROM p LEFT JOIN gazetteer g ON g.place = lower(regexp_replace(p.location, '^\s+|\s+$', '', 'g'))
