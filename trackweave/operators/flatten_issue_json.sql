-- Snapshot issues flattened to one column per leaf path; DuckDB over the landing tables.
WITH snap AS (
  SELECT repo_id, number, doc_id, fetched_at, body, file_name FROM (
    SELECT *, row_number() OVER (PARTITION BY repo_id, number ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM (SELECT *, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.json$', ''), '([0-9]+)$', 1) AS BIGINT) AS number FROM (SELECT DISTINCT doc_id, repo_id, file_name, fetched_at, status, body FROM issue_docs)
          WHERE (status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END, '$.number') IN ('BIGINT', 'UBIGINT'), false))
    WHERE number IS NOT NULL) WHERE rn = 1)SELECT repo_id,
  json_extract_string(body, '$.url') AS url,
  json_extract_string(body, '$.repository_url') AS repository_url,
  json_extract_string(body, '$.labels_url') AS labels_url,
  json_extract_string(body, '$.comments_url') AS comments_url,
  json_extract_string(body, '$.events_url') AS events_url,
  json_extract_string(body, '$.html_url') AS html_url,
  TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS id,
  json_extract_string(body, '$.node_id') AS node_id,
  TRY_CAST(json_extract_string(body, '$.number') AS BIGINT) AS number,
  json_extract_string(body, '$.title') AS title,
  json_extract_string(body, '$.user.login') AS user_login,
  TRY_CAST(json_extract_string(body, '$.user.id') AS BIGINT) AS user_id,
  json_extract_string(body, '$.user.node_id') AS user_node_id,
  json_extract_string(body, '$.user.avatar_url') AS user_avatar_url,
  json_extract_string(body, '$.user.gravatar_id') AS user_gravatar_id,
  json_extract_string(body, '$.user.url') AS user_url,
  json_extract_string(body, '$.user.html_url') AS user_html_url,
  json_extract_string(body, '$.user.followers_url') AS user_followers_url,
  json_extract_string(body, '$.user.following_url') AS user_following_url,
  json_extract_string(body, '$.user.gists_url') AS user_gists_url,
  json_extract_string(body, '$.user.starred_url') AS user_starred_url,
  json_extract_string(body, '$.user.subscriptions_url') AS user_subscriptions_url,
  json_extract_string(body, '$.user.organizations_url') AS user_organizations_url,
  json_extract_string(body, '$.user.repos_url') AS user_repos_url,
  json_extract_string(body, '$.user.events_url') AS user_events_url,
  json_extract_string(body, '$.user.received_events_url') AS user_received_events_url,
  json_extract_string(body, '$.user.type') AS user_type,
  json_extract_string(body, '$.user.user_view_type') AS user_user_view_type,
  TRY_CAST(json_extract_string(body, '$.user.site_admin') AS BOOLEAN) AS user_site_admin,
  CASE WHEN json_type(body, '$.labels') = 'ARRAY' THEN list_transform(json_extract(body, '$.labels[*]'), lambda x: {
      'id': TRY_CAST(json_extract_string(x, '$.id') AS BIGINT), 'node_id': json_extract_string(x, '$.node_id'),
      'url': json_extract_string(x, '$.url'), 'name': json_extract_string(x, '$.name'),
      'color': json_extract_string(x, '$.color'), 'default': TRY_CAST(json_extract_string(x, '$.default') AS BOOLEAN),
      'description': json_extract_string(x, '$.description')}) END AS labels,
  json_extract_string(body, '$.state') AS state,
  TRY_CAST(json_extract_string(body, '$.locked') AS BOOLEAN) AS locked,
  TRY_CAST(json_extract_string(body, '$.comments') AS BIGINT) AS comments,
  TRY_CAST(json_extract_string(body, '$.created_at') AS TIMESTAMPTZ) AS created_at,
  TRY_CAST(json_extract_string(body, '$.updated_at') AS TIMESTAMPTZ) AS updated_at,
  TRY_CAST(json_extract_string(body, '$.closed_at') AS TIMESTAMPTZ) AS closed_at,
  json_extract_string(body, '$.author_association') AS author_association,
  json_extract_string(body, '$.body') AS body,
  json_extract_string(body, '$.reactions.url') AS reactions_url,
  TRY_CAST(json_extract_string(body, '$.reactions.total_count') AS BIGINT) AS reactions_total_count,
  TRY_CAST(json_extract_string(body, '$.reactions."+1"') AS BIGINT) AS reactions_plus1,
  TRY_CAST(json_extract_string(body, '$.reactions."-1"') AS BIGINT) AS reactions_minus1,
  TRY_CAST(json_extract_string(body, '$.reactions.laugh') AS BIGINT) AS reactions_laugh,
  TRY_CAST(json_extract_string(body, '$.reactions.hooray') AS BIGINT) AS reactions_hooray,
  TRY_CAST(json_extract_string(body, '$.reactions.confused') AS BIGINT) AS reactions_confused,
  TRY_CAST(json_extract_string(body, '$.reactions.heart') AS BIGINT) AS reactions_heart,
  TRY_CAST(json_extract_string(body, '$.reactions.rocket') AS BIGINT) AS reactions_rocket,
  TRY_CAST(json_extract_string(body, '$.reactions.eyes') AS BIGINT) AS reactions_eyes,
  json_extract_string(body, '$.timeline_url') AS timeline_url,
  json_extract_string(body, '$.state_reason') AS state_reason
FROM snap WHERE NOT json_exists(body, '$.pull_request')
