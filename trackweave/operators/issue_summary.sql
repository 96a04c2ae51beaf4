-- Per-issue rollup of the wide table; DuckDB over the landing tables.
SELECT repo_id, number,
  list(comment_user_login_name_company ORDER BY comment_created_at, comment_user_login, comment_id) AS commenters,
  CAST(coalesce(sum(comment_reactions_total_count), 0) AS BIGINT) AS comment_reactions,
  max(n_comments) AS n_comments, max(issue_reactions_total_count) AS issue_reactions_total_count, max(issue_reactions_plus1) AS issue_reactions_plus1, max(issue_reactions_minus1) AS issue_reactions_minus1, max(issue_reactions_laugh) AS issue_reactions_laugh, max(issue_reactions_hooray) AS issue_reactions_hooray, max(issue_reactions_confused) AS issue_reactions_confused, max(issue_reactions_heart) AS issue_reactions_heart, max(issue_reactions_rocket) AS issue_reactions_rocket, max(issue_reactions_eyes) AS issue_reactions_eyes
FROM (
SELECT c.repo_id, c.comment_id, c.number, i.title, i.issue_text, i.label_names, i.issue_user_login, i.author_association, a.name AS issue_user_login_name, a.company AS issue_user_login_company, a.name_company AS issue_user_login_name_company, a.email AS issue_user_login_email, a.followers AS issue_user_login_followers, a.location AS issue_user_login_location, a.location_lat AS issue_user_login_location_lat, a.location_lon AS issue_user_login_location_lon, i.issue_created_at, i.issue_updated_at, i.issue_reactions_total_count, i.issue_reactions_plus1, i.issue_reactions_minus1, i.issue_reactions_laugh, i.issue_reactions_hooray, i.issue_reactions_confused, i.issue_reactions_heart, i.issue_reactions_rocket, i.issue_reactions_eyes, i.n_comments, c.comment_text, c.comment_user_login, u.name AS comment_user_login_name, u.company AS comment_user_login_company, u.name_company AS comment_user_login_name_company, u.email AS comment_user_login_email, u.followers AS comment_user_login_followers, u.location AS comment_user_login_location, u.location_lat AS comment_user_login_location_lat, u.location_lon AS comment_user_login_location_lon, c.comment_created_at, c.comment_updated_at, c.comment_reactions_total_count, c.comment_reactions_plus1, c.comment_reactions_minus1, c.comment_reactions_laugh, c.comment_reactions_hooray, c.comment_reactions_confused, c.comment_reactions_heart, c.comment_reactions_rocket, c.comment_reactions_eyes
FROM (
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
) c
JOIN (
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
) i ON c.repo_id = i.repo_id AND c.number = i.number
JOIN (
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
) a ON a.user_login = i.issue_user_login
JOIN (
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
) u ON u.user_login = c.comment_user_login
WHERE (c.comment_user_login IS NULL OR c.comment_user_login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]'))
  AND (i.issue_user_login IS NULL OR i.issue_user_login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]'))
  AND a.user_login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]') AND u.user_login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]')
) w
GROUP BY repo_id, number
