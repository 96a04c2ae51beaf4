-- Pages read while full and the next page of each thread; DuckDB over the landing tables.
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
