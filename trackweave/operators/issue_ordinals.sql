-- Dense 0-based row number of every issue in key order; DuckDB over the landing tables.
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
)SELECT repo_id, number, row_number() OVER (ORDER BY repo_id, number) - 1 AS row_index FROM issues
