-- Non-bot comments, commenters and issues per repository and UTC month; DuckDB over the landing tables.
WITH comments AS (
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
)SELECT repo_id, strftime(timezone('UTC', comment_created_at), '%Y-%m') AS month, count(*) AS comments,
  count(DISTINCT comment_user_login) AS commenters, count(DISTINCT number) AS issues
FROM comments
WHERE (comment_user_login IS NULL OR comment_user_login NOT IN ('dependabot[bot]', 'GPUtester', 'github-actions[bot]')) AND number IS NOT NULL
GROUP BY 1, 2
