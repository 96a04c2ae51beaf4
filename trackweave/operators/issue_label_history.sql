-- Fetches at which an issue's set of labels changed; DuckDB over the landing tables.
WITH d AS (
  SELECT DISTINCT doc_id, repo_id, file_name, fetched_at, status, body FROM (SELECT * FROM issue_docs UNION ALL BY NAME SELECT * FROM issue_refetches)),
good AS (
  SELECT *, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.json$', ''), '([0-9]+)$', 1) AS BIGINT) AS number
  FROM (SELECT * REPLACE (CASE WHEN json_valid(body) THEN body END AS body) FROM d)
  WHERE (status IS NULL OR status = 200) AND json_type(body) = 'OBJECT' AND json_type(body, '$.number') IN ('BIGINT', 'UBIGINT')
    AND NOT json_exists(body, '$.pull_request')),
fetches AS (
  SELECT repo_id, number, doc_id, fetched_at,
    CASE WHEN json_type(body, '$.labels') = 'ARRAY'
         THEN list_transform(json_extract(body, '$.labels[*]'), lambda x: json_extract_string(x, '$.name')) ELSE []::VARCHAR[] END AS labels_after
  FROM good WHERE number IS NOT NULL),
compared AS (
  SELECT *, lag(labels_after) OVER (PARTITION BY repo_id, number ORDER BY fetched_at, doc_id) AS labels_before FROM fetches),
changes AS (
  SELECT *, list_sort(list_distinct(list_filter(labels_after, lambda x: NOT list_contains(labels_before, x)))) AS added,
    list_sort(list_distinct(list_filter(labels_before, lambda x: NOT list_contains(labels_after, x)))) AS removed
  FROM compared WHERE labels_before IS NOT NULL)
SELECT repo_id, number, doc_id, fetched_at, labels_before, labels_after, added, removed FROM changes WHERE len(added) + len(removed) > 0
