-- Top-k cosine hits per request; DuckDB over the landing tables.
WITH e AS (SELECT *, CAST(vector AS DOUBLE[]) AS dv FROM issue_vectors
        WHERE vector IS NOT NULL AND len(vector) = 768 AND list_dot_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[])) > 0),
q AS (SELECT *, CAST(vector AS DOUBLE[]) AS dv FROM search_requests
      WHERE vector IS NOT NULL AND len(vector) = 768 AND k > 0 AND list_dot_product(CAST(vector AS DOUBLE[]), CAST(vector AS DOUBLE[])) > 0),
s AS (SELECT q.query_id, q.k, e.id, e.subject, e.repo_id, e.number, e.inserted_at,
        list_dot_product(e.dv, q.dv) / sqrt(list_dot_product(e.dv, e.dv) * list_dot_product(q.dv, q.dv)) AS score
      FROM q JOIN e ON true),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, id, inserted_at) AS rn FROM s)
SELECT query_id, CAST(rn AS INTEGER) AS rank, id, score, subject, repo_id, number FROM r WHERE rn <= k
