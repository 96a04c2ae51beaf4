-- Integer key of the text key in every distinct file name; DuckDB over the landing tables.
SELECT file_name, key_text,
  CASE WHEN regexp_full_match(regexp_replace(key_text, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
       THEN TRY_CAST(regexp_replace(key_text, '^\s+|\s+$', '', 'g') AS BIGINT) END AS key
FROM (SELECT file_name, regexp_extract(regexp_replace(file_name, '\.json$', ''), '([^_]*)$', 1) AS key_text
      FROM (SELECT DISTINCT file_name FROM issue_docs))
