-- Collection rows accepted by a 768-dimension insert; DuckDB over the landing tables.
SELECT id, repo_id, number, subject, inserted_at, vector FROM issue_vectors WHERE vector IS NOT NULL AND len(vector) = 768
