-- Whether each chosen issue is in the issue table; DuckDB over the landing tables.
WITH issues AS (
WITH snap AS (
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
)
SELECT repo_id, number,
  json_extract_string(body, '$.title') AS title,
  json_extract_string(body, '$.body') AS issue_text,
  json_extract_string(body, '$.user.login') AS issue_user_login,
  json_extract_string(body, '$.author_association') AS author_association,
  CASE WHEN json_type(body, '$.labels') = 'ARRAY'
       THEN list_transform(json_extract(body, '$.labels[*]'), lambda x: json_extract_string(x, '$.name'))
       ELSE []::VARCHAR[] END AS label_names,
  TRY_CAST(json_extract_string(body, '$.created_at') AS TIMESTAMPTZ) AS issue_created_at,
  TRY_CAST(json_extract_string(body, '$.updated_at') AS TIMESTAMPTZ) AS issue_updated_at,
  TRY_CAST(json_extract_string(body, '$.reactions.total_count') AS BIGINT) AS issue_reactions_total_count,
  TRY_CAST(json_extract_string(body, '$.reactions."+1"') AS BIGINT) AS issue_reactions_plus1,
  TRY_CAST(json_extract_string(body, '$.reactions."-1"') AS BIGINT) AS issue_reactions_minus1,
  TRY_CAST(json_extract_string(body, '$.reactions.laugh') AS BIGINT) AS issue_reactions_laugh,
  TRY_CAST(json_extract_string(body, '$.reactions.hooray') AS BIGINT) AS issue_reactions_hooray,
  TRY_CAST(json_extract_string(body, '$.reactions.confused') AS BIGINT) AS issue_reactions_confused,
  TRY_CAST(json_extract_string(body, '$.reactions.heart') AS BIGINT) AS issue_reactions_heart,
  TRY_CAST(json_extract_string(body, '$.reactions.rocket') AS BIGINT) AS issue_reactions_rocket,
  TRY_CAST(json_extract_string(body, '$.reactions.eyes') AS BIGINT) AS issue_reactions_eyes,
  TRY_CAST(json_extract_string(body, '$.comments') AS BIGINT) AS n_comments
FROM snap
WHERE NOT json_exists(body, '$.pull_request')
),
listing_latest AS (
  SELECT *, CASE WHEN NOT ((status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)
                      AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true))
                 THEN 'failed' WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'good' END AS state
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, doc_id DESC) AS rn
          FROM listing_pages) WHERE rn = 1)),
crawl_stops AS (
  SELECT c.crawl_id, c.repo_id,
    least(coalesce(p.first_absent, 1), coalesce(p.first_stop, coalesce(p.first_absent, 1))) AS stop
  FROM (SELECT crawl_id, min(repo_id) AS repo_id FROM listing_pages GROUP BY crawl_id) c
  LEFT JOIN (
    SELECT crawl_id, coalesce(min(CASE WHEN page <> rn THEN rn END), count(*) + 1) AS first_absent,
           min(CASE WHEN state <> 'good' THEN page END) AS first_stop
    FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY page) AS rn FROM listing_latest WHERE page >= 1)
    GROUP BY crawl_id) p USING (crawl_id)),
crawl_items AS (
  SELECT DISTINCT crawl_id, repo_id, page, position, number, item_id, user_login, is_pull_request, state,
         title, label_names, created_at, comments FROM (
    SELECT l.crawl_id, l.repo_id, l.page, CAST(pos AS INTEGER) AS position,
      TRY_CAST(json_extract_string(e, '$.number') AS BIGINT) AS number,
      TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS item_id,
      json_extract_string(e, '$.user.login') AS user_login,
      json_exists(e, '$.pull_request') AS is_pull_request,
      json_extract_string(e, '$.state') AS state,
      json_extract_string(e, '$.title') AS title,
      CASE WHEN json_type(e, '$.labels') = 'ARRAY'
           THEN list_transform(json_extract(e, '$.labels[*]'), lambda x: json_extract_string(x, '$.name'))
           ELSE []::VARCHAR[] END AS label_names,
      TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS created_at,
      TRY_CAST(json_extract_string(e, '$.comments') AS BIGINT) AS comments
    FROM (SELECT l.*, pos, json_extract(l.body, '$[' || pos || ']') AS e
          FROM (SELECT ll.*, unnest(range(CAST(json_array_length(ll.body) AS BIGINT))) AS pos
                FROM listing_latest ll JOIN crawl_stops s USING (crawl_id)
                WHERE ll.page >= 1 AND ll.page < s.stop) l) l)),
to_fetch AS (
  SELECT DISTINCT i.repo_id, i.number,
    'https://api.tracker.example/repos/' || r.owner || '/' || r.name || '/issues/' || CAST(i.number AS VARCHAR) AS detail_url,
    'issue_detail_' || printf('%05d', i.number) || '.json' AS file_name
  FROM crawl_items i JOIN repositories r ON r.repo_id = i.repo_id
  WHERE NOT i.is_pull_request AND i.state = 'open' AND (i.user_login IS NULL OR i.user_login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]'))
    AND i.number IS NOT NULL)SELECT t.repo_id, t.number, EXISTS (SELECT 1 FROM issues i WHERE i.repo_id = t.repo_id AND i.number = t.number) AS present
FROM to_fetch t
