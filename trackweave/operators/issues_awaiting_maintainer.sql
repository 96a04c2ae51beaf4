-- Open issues where a maintainer has not had the last word; DuckDB over the landing tables.
WITH elements AS (
  SELECT repo_id, fetched_at, doc_id, pos, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM ({{land_comment_docs}}))),
associations AS (
  SELECT comment_id, association FROM (
    SELECT TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS comment_id, json_extract_string(e, '$.author_association') AS association,
      row_number() OVER (PARTITION BY TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn
    FROM elements WHERE json_type(e) = 'OBJECT')
  WHERE rn = 1),
issues AS (
  SELECT repo_id, number, json_extract_string(body, '$.user.login') AS login, json_extract_string(body, '$.author_association') AS association,
    TRY_CAST(json_extract_string(body, '$.created_at') AS TIMESTAMPTZ) AS created_at
  FROM ({{land_issue_docs}}) WHERE json_extract_string(body, '$.state') = 'open' AND NOT json_exists(body, '$.pull_request')),
posts AS (
  SELECT repo_id, number, 0 AS place, 0 AS comment_id, created_at, association FROM issues
  WHERE login IS NULL OR login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]')
  UNION ALL
  SELECT c.repo_id, c.number, 1, c.comment_id, c.comment_created_at, a.association FROM ({{comment_table}}) c JOIN associations a USING (comment_id)
  WHERE comment_user_login IS NULL OR comment_user_login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]')),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY repo_id, number ORDER BY place, created_at NULLS FIRST, comment_id) AS n,
    coalesce(association IN ('OWNER', 'MEMBER', 'COLLABORATOR'), false) AS by_maintainer
  FROM posts WHERE number IS NOT NULL),
answered AS (
  SELECT repo_id, number, coalesce(max(CASE WHEN by_maintainer THEN n END), 0) AS answer FROM numbered GROUP BY ALL HAVING min(place) = 0)
SELECT repo_id, number, count(*) AS waiting_posts, arg_min(created_at, n) AS waiting_since, arg_max(created_at, n) AS last_post_at
FROM numbered JOIN answered USING (repo_id, number) WHERE n > answer GROUP BY repo_id, number
