-- Issue number of every distinct landed file name; DuckDB over the landing tables.
SELECT file_name, TRY_CAST(regexp_extract(regexp_replace(file_name, '\.json$', ''), '([0-9]+)$', 1) AS BIGINT) AS number FROM (SELECT DISTINCT file_name FROM issue_docs)
