-- Issue vectors refused by a 768-dimension insert; DuckDB over the landing tables.
SELECT id, repo_id, number, inserted_at, CAST(len(vector) AS INTEGER) AS dim,
  CASE WHEN vector IS NULL THEN 'missing_vector' ELSE 'wrong_dimension' END AS reject_reason
FROM issue_vectors WHERE vector IS NULL OR len(vector) <> 768
