-- Collection rows left after deleting subject 'history'; DuckDB over the landing tables.
SELECT id, repo_id, number, subject, inserted_at, vector FROM issue_vectors WHERE subject IS NULL OR subject <> 'history'
