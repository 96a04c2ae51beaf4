-- Display string 'name (company)' of each profile; DuckDB over the landing tables.
WITH profiles AS (
  SELECT login, doc_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM (SELECT DISTINCT doc_id, login, file_name, fetched_at, status, body FROM user_docs)
    WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.login') <> 'NULL', false)) WHERE rn = 1)SELECT login AS user_login, json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.company') AS company,
  coalesce(json_extract_string(body, '$.name'), 'None') || ' (' || coalesce(json_extract_string(body, '$.company'), 'None') || ')' AS name_company
FROM profiles
