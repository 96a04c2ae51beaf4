-- Latest good issue doc per (repo_id, file number); DuckDB over the landing tables.
WITH d AS (SELECT DISTINCT doc_id, repo_id, file_name, fetched_at, status, body FROM issue_docs),
good AS (
  SELECT *, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.json$', ''), '([0-9]+)$', 1) AS BIGINT) AS number
  FROM d
  WHERE (status IS NULL OR status = 200)
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.number') IN ('BIGINT', 'UBIGINT'), false)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id, number ORDER BY fetched_at DESC, doc_id DESC) AS rn
  FROM good WHERE number IS NOT NULL
)
SELECT repo_id, number, doc_id, fetched_at, body FROM ranked WHERE rn = 1
