-- Items of the listing pages each crawl read; DuckDB over the landing tables.
WITH listing_latest AS (
  SELECT *, CASE WHEN NOT ((status IS NULL OR status = 200) AND coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'ARRAY', false)
                      AND coalesce(list_bool_and(list_transform(json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true))
                 THEN 'failed' WHEN json_array_length(body) = 0 THEN 'empty' ELSE 'good' END AS state
  FROM (SELECT * EXCLUDE (rn) FROM (
          SELECT *, row_number() OVER (PARTITION BY crawl_id, page ORDER BY fetched_at DESC, doc_id DESC) AS rn
          FROM listing_pages) WHERE rn = 1)),
crawl_stops AS (
  SELECT c.crawl_id, c.repo_id,
    least(coalesce(p.first_absent, 1), coalesce(p.first_stop, coalesce(p.first_absent, 1))) AS stop
  FROM (SELECT crawl_id, min(repo_id) AS repo_id FROM listing_pages GROUP BY crawl_id) c
  LEFT JOIN (
    SELECT crawl_id, coalesce(min(CASE WHEN page <> rn THEN rn END), count(*) + 1) AS first_absent,
           min(CASE WHEN state <> 'good' THEN page END) AS first_stop
    FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id ORDER BY page) AS rn FROM listing_latest WHERE page >= 1)
    GROUP BY crawl_id) p USING (crawl_id)),
crawl_items AS (
  SELECT DISTINCT crawl_id, repo_id, page, position, number, item_id, user_login, is_pull_request, state,
         title, label_names, created_at, comments FROM (
    SELECT l.crawl_id, l.repo_id, l.page, CAST(pos AS INTEGER) AS position,
      TRY_CAST(json_extract_string(e, '$.number') AS BIGINT) AS number,
      TRY_CAST(json_extract_string(e, '$.id') AS BIGINT) AS item_id,
      json_extract_string(e, '$.user.login') AS user_login,
      json_exists(e, '$.pull_request') AS is_pull_request,
      json_extract_string(e, '$.state') AS state,
      json_extract_string(e, '$.title') AS title,
      CASE WHEN json_type(e, '$.labels') = 'ARRAY'
           THEN list_transform(json_extract(e, '$.labels[*]'), lambda x: json_extract_string(x, '$.name'))
           ELSE []::VARCHAR[] END AS label_names,
      TRY_CAST(json_extract_string(e, '$.created_at') AS TIMESTAMPTZ) AS created_at,
      TRY_CAST(json_extract_string(e, '$.comments') AS BIGINT) AS comments
    FROM (SELECT l.*, pos, json_extract(l.body, '$[' || pos || ']') AS e
          FROM (SELECT ll.*, unnest(range(CAST(json_array_length(ll.body) AS BIGINT))) AS pos
                FROM listing_latest ll JOIN crawl_stops s USING (crawl_id)
                WHERE ll.page >= 1 AND ll.page < s.stop) l) l))SELECT DISTINCT crawl_id, repo_id, page, position, number, item_id, user_login, is_pull_request, state FROM crawl_items
