-- Docs, good and rejected docs, keys and entities per landing source; DuckDB over the landing tables.
WITH snap AS (
  SELECT repo_id, number, doc_id, fetched_at, body, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, number ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM (SELECT *, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.json$', ''), '([0-9]+)$', 1) AS BIGINT) AS number FROM (SELECT DISTINCT doc_id, repo_id, file_name, fetched_at, status, body FROM issue_docs)
          WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.number') IN ('BIGINT', 'UBIGINT'), false))
    WHERE number IS NOT NULL) WHERE rn = 1),
issues AS (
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
comments AS (
WITH d AS (SELECT DISTINCT doc_id, repo_id, comments_url, page, fetched_at, status, body FROM comment_docs),
good AS (
  SELECT * FROM d
  WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)
),
pages AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY comments_url, page ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM good) WHERE rn = 1
),
el AS (
  SELECT repo_id, doc_id, fetched_at, pos, json_extract(body, '$[' || pos || ']') AS e
  FROM (SELECT *, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS pos FROM pages)
),
flat AS (
  SELECT repo_id, doc_id, fetched_at, pos,
    TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS comment_id,
    json_extract_string(e, '$.html_url') AS html_url,
    json_extract_string(e, '$.body') AS comment_text,
    json_extract_string(e, '$.user.login') AS comment_user_login,
    TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS comment_created_at,
    TRY_CAST(json_extract_string(e, '$.updated_at') AS TIMESTAMPTZ) AS comment_updated_at,
    TRY_CAST(json_extract_string(e, '$.reactions.total_count') AS BIGINT) AS comment_reactions_total_count,
    TRY_CAST(json_extract_string(e, '$.reactions."+1"') AS BIGINT) AS comment_reactions_plus1,
    TRY_CAST(json_extract_string(e, '$.reactions."-1"') AS BIGINT) AS comment_reactions_minus1,
    TRY_CAST(json_extract_string(e, '$.reactions.laugh') AS BIGINT) AS comment_reactions_laugh,
    TRY_CAST(json_extract_string(e, '$.reactions.hooray') AS BIGINT) AS comment_reactions_hooray,
    TRY_CAST(json_extract_string(e, '$.reactions.confused') AS BIGINT) AS comment_reactions_confused,
    TRY_CAST(json_extract_string(e, '$.reactions.heart') AS BIGINT) AS comment_reactions_heart,
    TRY_CAST(json_extract_string(e, '$.reactions.rocket') AS BIGINT) AS comment_reactions_rocket,
    TRY_CAST(json_extract_string(e, '$.reactions.eyes') AS BIGINT) AS comment_reactions_eyes
  FROM el WHERE json_type(e) = 'OBJECT'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC, doc_id DESC, pos DESC) AS rn
  FROM flat WHERE comment_id IS NOT NULL
)
SELECT repo_id, comment_id,
  CASE WHEN regexp_full_match(split_part(split_part(html_url, '/', 7), '#', 1), '[0-9]+')
       THEN TRY_CAST(split_part(split_part(html_url, '/', 7), '#', 1) AS BIGINT) END AS number,
  comment_text, comment_user_login, comment_created_at, comment_updated_at,
  comment_reactions_total_count, comment_reactions_plus1, comment_reactions_minus1, comment_reactions_laugh,
  comment_reactions_hooray, comment_reactions_confused, comment_reactions_heart, comment_reactions_rocket,
  comment_reactions_eyes
FROM ranked WHERE rn = 1
),
users AS (
WITH d AS (SELECT DISTINCT doc_id, login, file_name, fetched_at, status, body FROM user_docs),
good AS (
  SELECT * FROM d
  WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false)
    AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.login') <> 'NULL', false)
),
snap AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY login ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM good)
  WHERE rn = 1
),
p AS (
  SELECT json_extract_string(body, '$.login') AS user_login,
    json_extract_string(body, '$.name') AS name,
    json_extract_string(body, '$.email') AS email,
    json_extract_string(body, '$.company') AS company,
    json_extract_string(body, '$.location') AS location,
    TRY_CAST(json_extract_string(body, '$.followers') AS BIGINT) AS followers
  FROM snap
)
SELECT user_login, name, email, company,
  coalesce(name, 'None') || ' (' || coalesce(company, 'None') || ')' AS name_company,
  location, g.lat AS location_lat, g.lon AS location_lon, followers
FROM p LEFT JOIN gazetteer g ON g.place = lower(regexp_replace(p.location, '^\s+|\s+$', '', 'g'))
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
                WHERE ll.page >= 1 AND ll.page < s.stop) l) l)), ig AS (SELECT DISTINCT doc_id, repo_id, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.json$', ''), '([0-9]+)$', 1) AS BIGINT) AS number FROM issue_docs WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.number') IN ('BIGINT', 'UBIGINT'), false)),
cg AS (SELECT DISTINCT doc_id, comments_url, page FROM comment_docs WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)),
ug AS (SELECT DISTINCT doc_id, login FROM user_docs WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.login') <> 'NULL', false)),
lg AS (SELECT DISTINCT doc_id, crawl_id, page FROM listing_pages
       WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)
         AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'),
                                                   lambda x: json_type(x) = 'OBJECT')), true)),
counts AS (
  SELECT 'listing' AS source, (SELECT count(DISTINCT doc_id) FROM listing_pages) AS docs, (SELECT count(*) FROM lg) AS good_docs,
    (SELECT count(*) FROM (SELECT DISTINCT crawl_id, page FROM lg)) AS keys,
    (SELECT count(*) FROM (SELECT DISTINCT crawl_id, page, position FROM crawl_items)) AS entities
  UNION ALL SELECT 'issue', (SELECT count(DISTINCT doc_id) FROM issue_docs), (SELECT count(*) FROM ig),
    (SELECT count(*) FROM (SELECT DISTINCT repo_id, number FROM ig)), (SELECT count(*) FROM issues)
  UNION ALL SELECT 'comment', (SELECT count(DISTINCT doc_id) FROM comment_docs), (SELECT count(*) FROM cg),
    (SELECT count(*) FROM (SELECT DISTINCT comments_url, page FROM cg)), (SELECT count(*) FROM comments)
  UNION ALL SELECT 'user', (SELECT count(DISTINCT doc_id) FROM user_docs), (SELECT count(*) FROM ug),
    (SELECT count(*) FROM (SELECT DISTINCT login FROM ug)), (SELECT count(*) FROM users))
SELECT source, CAST(docs AS BIGINT) AS docs, CAST(good_docs AS BIGINT) AS good_docs,
  CAST(docs - good_docs AS BIGINT) AS rejected_docs, CAST(keys AS BIGINT) AS keys, CAST(entities AS BIGINT) AS entities
FROM counts
