-- Unusable landed docs of the three sources with the first reason that applies.
WITH docs AS (
  SELECT DISTINCT 'issue' AS source, doc_id, fetched_at, status, body FROM issue_docs
  UNION ALL SELECT DISTINCT 'comment', doc_id, fetched_at, status, body FROM comment_docs
  UNION ALL SELECT DISTINCT 'user', doc_id, fetched_at, status, body FROM user_docs
),
r AS (
  SELECT source, doc_id, fetched_at, status,
    CASE
      WHEN status IS NOT NULL AND status <> 200 THEN 'status'
      WHEN regexp_full_match(body, '\s*') THEN 'empty'
      WHEN NOT json_valid(body) THEN 'invalid_json'
      WHEN json_type(vb) = 'OBJECT' AND json_exists(vb, '$.message')
           AND (source = 'comment'
                OR (source = 'issue' AND NOT json_exists(vb, '$.number'))
                OR (source = 'user' AND NOT json_exists(vb, '$.login'))) THEN 'error_body'
      WHEN source = 'issue' AND NOT (json_type(vb) = 'OBJECT'
           AND coalesce(json_type(vb, '$.number') IN ('BIGINT', 'UBIGINT'), false)) THEN 'wrong_shape'
      WHEN source = 'user' AND NOT (json_type(vb) = 'OBJECT'
           AND coalesce(json_type(vb, '$.login') <> 'NULL', false)) THEN 'wrong_shape'
      WHEN source = 'comment' AND json_type(vb) <> 'ARRAY' THEN 'wrong_shape'
    END AS reason
  FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS vb FROM docs)
)
SELECT source, doc_id, fetched_at, status, reason FROM r WHERE reason IS NOT NULL
