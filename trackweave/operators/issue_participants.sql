-- Who took part in each issue's discussion; DuckDB over the landing tables.
SELECT repo_id, number, comment_user_login AS user_login, max(comment_user_login_name_company) AS name_company, count(*) AS comments,
  coalesce(sum(comment_reactions_total_count), 0) AS reactions, min(comment_created_at) AS first_comment_at, max(comment_created_at) AS last_comment_at
FROM ({{issue_with_comments}})
GROUP BY repo_id, number, comment_user_login
