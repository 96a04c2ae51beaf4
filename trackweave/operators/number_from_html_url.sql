-- Issue number of every distinct comment web URL; DuckDB over the landing tables.
WITH good_pages AS (
  SELECT * FROM (SELECT DISTINCT doc_id, repo_id, comments_url, page, fetched_at, status, body FROM comment_docs)
  WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)),
elements AS (
  SELECT doc_id, comments_url, page, CAST(pos AS INTEGER) AS position, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM good_pages))SELECT html_url, CASE WHEN regexp_full_match(split_part(split_part(html_url, '/', 7), '#', 1), '[0-9]+') THEN TRY_CAST(split_part(split_part(html_url, '/', 7), '#', 1) AS BIGINT) END AS number
FROM (SELECT DISTINCT json_extract_string(e, '$.html_url') AS html_url FROM elements) WHERE html_url IS NOT NULL
