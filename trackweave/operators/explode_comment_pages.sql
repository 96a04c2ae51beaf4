-- Every element of every good thread page; DuckDB over the landing tables.
WITH good_pages AS (
  SELECT * FROM (SELECT DISTINCT doc_id, repo_id, comments_url, page, fetched_at, status, body FROM comment_docs)
  WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)),
elements AS (
  SELECT doc_id, comments_url, page, CAST(pos AS INTEGER) AS position, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM good_pages))SELECT doc_id, comments_url, page, position, TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS comment_id,
  json_extract_string(e, '$.html_url') AS html_url, json_extract_string(e, '$.user.login') AS user_login,
  TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS created_at
FROM elements
