-- Issue number of every distinct thread URL; DuckDB over the landing tables.
SELECT comments_url, CASE WHEN regexp_full_match(CASE WHEN len(string_split(comments_url, '/')) >= 2 THEN list_extract(string_split(comments_url, '/'), -2) END, '[0-9]+') THEN TRY_CAST(CASE WHEN len(string_split(comments_url, '/')) >= 2 THEN list_extract(string_split(comments_url, '/'), -2) END AS BIGINT) END AS number
FROM (SELECT DISTINCT comments_url FROM comment_docs)
