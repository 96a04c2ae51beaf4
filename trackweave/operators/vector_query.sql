-- Collection rows whose subject is 'history'; DuckDB over the landing tables.
SELECT id, subject, repo_id, number, inserted_at FROM issue_vectors WHERE subject = 'history'
