-- Latest good profile doc per login; DuckDB over the landing tables.
WITH d AS (SELECT DISTINCT doc_id, login, file_name, fetched_at, status, body FROM user_docs),
good AS (
  SELECT * FROM d
  WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.login') NOT IN ('NULL'), false)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM good
)
SELECT login, doc_id, fetched_at, body FROM ranked WHERE rn = 1
