-- Every landed response as a file record; DuckDB over the landing tables.
SELECT DISTINCT 'issue' AS source, doc_id, file_name AS file_key, CAST(strlen(body) AS BIGINT) AS length, fetched_at, status FROM issue_docs
UNION ALL SELECT DISTINCT 'comment', doc_id, comments_url || '?page=' || CAST(page AS VARCHAR), CAST(strlen(body) AS BIGINT), fetched_at, status FROM comment_docs
UNION ALL SELECT DISTINCT 'user', doc_id, file_name, CAST(strlen(body) AS BIGINT), fetched_at, status FROM user_docs
UNION ALL SELECT DISTINCT 'listing', doc_id, CAST(crawl_id AS VARCHAR) || '/' || CAST(page AS VARCHAR), CAST(strlen(body) AS BIGINT), fetched_at, status FROM listing_pages
