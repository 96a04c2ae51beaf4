-- Snapshot issues without the pull_request key; DuckDB over the landing tables.
WITH snap AS (
  SELECT repo_id, number, doc_id, fetched_at, body, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, number ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM (SELECT *, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.json$', ''), '([0-9]+)$', 1) AS BIGINT) AS number FROM (SELECT DISTINCT doc_id, repo_id, file_name, fetched_at, status, body FROM issue_docs)
          WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.number') IN ('BIGINT', 'UBIGINT'), false))
    WHERE number IS NOT NULL) WHERE rn = 1)SELECT repo_id, number, doc_id FROM snap WHERE NOT json_exists(body, '$.pull_request')
