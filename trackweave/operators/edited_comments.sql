-- Comments whose text differs between fetched copies; DuckDB over the landing tables.
WITH good_pages AS (
  SELECT * FROM (SELECT DISTINCT doc_id, repo_id, comments_url, page, fetched_at, status, body FROM comment_docs)
  WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)),
elements AS (
  SELECT doc_id, comments_url, page, CAST(pos AS INTEGER) AS position, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM good_pages))SELECT comment_id, versions, first_updated_at, last_updated_at FROM (
  SELECT comment_id, count(DISTINCT body) + max(CASE WHEN body IS NULL THEN 1 ELSE 0 END) AS versions,
    min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
  FROM (SELECT TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS comment_id, json_extract_string(e, '$.body') AS body,
          TRY_CAST(json_extract_string(e, '$.updated_at') AS TIMESTAMPTZ) AS updated_at FROM elements)
  WHERE comment_id IS NOT NULL GROUP BY comment_id) WHERE versions >= 2
