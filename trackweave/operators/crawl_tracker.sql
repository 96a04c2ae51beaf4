-- Every URL that a crawl of the chosen issues asks for, with its answer; DuckDB over the landing tables.
WITH RECURSIVE latest AS (
  SELECT url, status, body, json_type(body) AS kind FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY recorded_at DESC, response_id DESC) AS rn FROM recorded_responses)
  WHERE rn = 1),
issues AS (
  SELECT f.url, status, body,
    coalesce(status = 200 AND kind = 'OBJECT' AND json_type(body, '$.number') IN ('BIGINT', 'UBIGINT'), false) AS good
  FROM (SELECT DISTINCT detail_url AS url FROM ({{issues_to_fetch}})) f LEFT JOIN latest USING (url)),
discussed AS (
  SELECT json_extract_string(body, '$.comments_url') AS comments_url, json_extract_string(body, '$.user.login') AS login
  FROM issues WHERE good AND NOT json_exists(body, '$.pull_request')),
pages AS (
  SELECT DISTINCT comments_url, 1 AS page, comments_url AS url FROM discussed WHERE comments_url IS NOT NULL
  UNION ALL
  SELECT p.comments_url, p.page + 1, p.comments_url || '?page=' || (p.page + 1)
  FROM pages p JOIN latest l ON l.url = p.url
  WHERE l.status = 200 AND l.kind = 'ARRAY' AND json_array_length(l.body) = 30),
threads AS (
  SELECT p.url, status, body, coalesce(status = 200 AND kind = 'ARRAY', false) AS good FROM pages p LEFT JOIN latest USING (url)),
logins AS (
  SELECT login FROM discussed
  UNION
  SELECT json_extract_string(e, '$.user.login') FROM (SELECT unnest(json_extract(body, '$[*]')) AS e FROM threads WHERE good)),
users AS (
  SELECT u.url, status, body, coalesce(status = 200 AND kind = 'OBJECT' AND json_extract_string(body, '$.login') IS NOT NULL, false) AS good
  FROM (SELECT 'https://api.tracker.example/users/' || login AS url FROM logins WHERE login IS NOT NULL) u LEFT JOIN latest USING (url))
SELECT url, 'issue' AS kind, status, good, body FROM issues
UNION ALL SELECT url, 'comments', status, good, body FROM threads
UNION ALL SELECT url, 'user', status, good, body FROM users
