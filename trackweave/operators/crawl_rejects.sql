-- The failed page that ended each crawl; DuckDB over the landing tables.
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
    GROUP BY crawl_id) p USING (crawl_id))SELECT s.crawl_id, l.page, l.doc_id, l.status, 'failed' AS reason
FROM crawl_stops s JOIN listing_latest l ON l.crawl_id = s.crawl_id AND l.page = s.stop WHERE l.state = 'failed'
