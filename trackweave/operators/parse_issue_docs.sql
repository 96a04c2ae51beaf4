-- Every issue doc with its usable flag and main fields; DuckDB over the landing tables.
SELECT doc_id, file_name, ok,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.number') AS BIGINT) END AS number,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) END AS issue_id,
  CASE WHEN ok THEN json_extract_string(body, '$.title') END AS title,
  CASE WHEN ok THEN json_extract_string(body, '$.state') END AS state,
  CASE WHEN ok THEN json_extract_string(body, '$.user.login') END AS user_login,
  CASE WHEN ok THEN TRY_CAST(json_extract_string(body, '$.created_at') AS TIMESTAMPTZ) END AS created_at,
  CASE WHEN ok THEN json_exists(body, '$.pull_request') END AS has_pull_request,
  CASE WHEN ok THEN CAST(CASE WHEN json_type(body, '$.labels') = 'ARRAY' THEN json_array_length(body, '$.labels') ELSE 0 END AS INTEGER) END AS n_labels
FROM (SELECT *, coalesce((status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.number') IN ('BIGINT', 'UBIGINT'), false), false) AS ok FROM (SELECT DISTINCT doc_id, repo_id, file_name, fetched_at, status, body FROM issue_docs))
