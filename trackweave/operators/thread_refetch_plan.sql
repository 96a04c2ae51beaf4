-- Next page to fetch of every issue thread not landed or not complete; DuckDB over the landing tables.
SELECT repo_id, number, comments_url, page,
  CASE WHEN complete IS NULL THEN 'not_landed' ELSE 'incomplete' END AS reason,
  comments_url || '|' || CAST(page AS VARCHAR) AS key,
  comments_url || '?per_page=30&page=' || CAST(page AS VARCHAR) AS url,
  file_name
FROM (
  SELECT th.repo_id, th.number, th.comments_url, th.file_name, pg.complete,
    CAST(CASE WHEN pg.complete IS NULL THEN 1 ELSE pg.next_page END AS INTEGER) AS page
  FROM (
WITH snap AS (
  SELECT repo_id, number, doc_id, fetched_at, body, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, number ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM (SELECT *, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.json$', ''), '([0-9]+)$', 1) AS BIGINT) AS number FROM (SELECT DISTINCT doc_id, repo_id, file_name, fetched_at, status, body FROM issue_docs)
          WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.number') IN ('BIGINT', 'UBIGINT'), false))
    WHERE number IS NOT NULL) WHERE rn = 1)SELECT repo_id, number, comments_url, thread_number,
  CASE WHEN thread_number IS NOT NULL THEN 'issue_comment_' || printf('%05d', thread_number) || '.json' END AS file_name
FROM (SELECT repo_id, number, json_extract_string(body, '$.comments_url') AS comments_url FROM snap
      WHERE NOT json_exists(body, '$.pull_request')) t,
LATERAL (SELECT CASE WHEN regexp_full_match(CASE WHEN len(string_split(t.comments_url, '/')) >= 2 THEN list_extract(string_split(t.comments_url, '/'), -2) END, '[0-9]+') THEN TRY_CAST(CASE WHEN len(string_split(t.comments_url, '/')) >= 2 THEN list_extract(string_split(t.comments_url, '/'), -2) END AS BIGINT) END AS thread_number)
  ) th LEFT JOIN (
WITH pages AS (
  SELECT repo_id, comments_url, page, doc_id, fetched_at, body FROM (
    SELECT *, row_number() OVER (PARTITION BY comments_url, page ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM (SELECT DISTINCT doc_id, repo_id, comments_url, page, fetched_at, status, body FROM comment_docs)
    WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)) WHERE rn = 1), sizes AS (SELECT comments_url, page, json_array_length(body) AS n FROM pages),
stops AS (
  SELECT comments_url, coalesce(min(CASE WHEN page <> rn THEN rn END), count(*) + 1) AS first_absent,
    min(CASE WHEN n < 30 THEN page END) AS first_short
  FROM (SELECT *, row_number() OVER (PARTITION BY comments_url ORDER BY page) AS rn FROM sizes WHERE page >= 1)
  GROUP BY comments_url),
t AS (
  SELECT u.comments_url, coalesce(first_short < first_absent, false) AS complete,
    CASE WHEN coalesce(first_short < first_absent, false) THEN first_short ELSE coalesce(first_absent, 1) - 1 END AS pages_read
  FROM (SELECT DISTINCT comments_url FROM pages) u LEFT JOIN stops USING (comments_url))
SELECT t.comments_url, CAST(t.pages_read AS INTEGER) AS pages_read,
  CAST(coalesce((SELECT sum(n) FROM sizes s WHERE s.comments_url = t.comments_url AND s.page >= 1 AND s.page <= t.pages_read), 0) AS BIGINT) AS comments_read,
  t.complete, CASE WHEN NOT t.complete THEN CAST(t.pages_read + 1 AS INTEGER) END AS next_page
FROM t
  ) pg ON th.comments_url = pg.comments_url
  WHERE th.comments_url IS NOT NULL AND NOT coalesce(pg.complete, false))
