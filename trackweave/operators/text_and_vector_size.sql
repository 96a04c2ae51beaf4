-- Collection rows per vector size; DuckDB over the landing tables.
SELECT CAST(len(vector) AS INTEGER) AS dim, count(*) AS vectors FROM issue_vectors GROUP BY 1
