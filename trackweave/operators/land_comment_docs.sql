-- Latest good thread page per (comments_url, page); DuckDB over the landing tables.
WITH d AS (SELECT DISTINCT doc_id, repo_id, comments_url, page, fetched_at, status, body FROM comment_docs),
good AS (
  SELECT * FROM d
  WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY comments_url, page ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM good
)
SELECT repo_id, comments_url, page, doc_id, fetched_at, body FROM ranked WHERE rn = 1
