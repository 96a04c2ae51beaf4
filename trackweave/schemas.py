"""Declared schemas of the tracker's JSON objects and of the landing tables.

Bodies are parsed once into a VARIANT and then cast to these struct types.  The
cast is tolerant per field: a field of the wrong type becomes null on its own
instead of voiding the whole object, which matters for real tracker payloads.
"""

USER_FIELDS_DDL = (
    "login string, id bigint, node_id string, avatar_url string, gravatar_id string, "
    "url string, html_url string, followers_url string, following_url string, "
    "gists_url string, starred_url string, subscriptions_url string, "
    "organizations_url string, repos_url string, events_url string, "
    "received_events_url string, type string, user_view_type string, site_admin boolean"
)

REACTIONS_DDL = (
    "url string, total_count bigint, `+1` bigint, `-1` bigint, laugh bigint, "
    "hooray bigint, confused bigint, heart bigint, rocket bigint, eyes bigint"
)

LABEL_DDL = (
    "id bigint, node_id string, url string, name string, color string, "
    "`default` boolean, description string"
)

# An issue detail object, without the fields that are always null.
ISSUE_DDL = (
    "struct<url string, repository_url string, labels_url string, comments_url string, "
    "events_url string, html_url string, id bigint, node_id string, number bigint, "
    f"title string, user struct<{USER_FIELDS_DDL}>, labels array<struct<{LABEL_DDL}>>, "
    "state string, locked boolean, comments bigint, created_at timestamp, "
    "updated_at timestamp, closed_at timestamp, author_association string, body string, "
    f"reactions struct<{REACTIONS_DDL}>, timeline_url string, state_reason string>"
)

# One element of a comment thread page.
COMMENT_DDL = (
    "struct<url string, html_url string, issue_url string, id bigint, node_id string, "
    f"user struct<{USER_FIELDS_DDL}>, created_at timestamp, updated_at timestamp, "
    f"author_association string, body string, reactions struct<{REACTIONS_DDL}>>"
)

# A user profile object.
PROFILE_DDL = (
    f"struct<{USER_FIELDS_DDL}, name string, company string, blog string, "
    "location string, email string, hireable boolean, bio string, "
    "twitter_username string, public_repos bigint, public_gists bigint, "
    "followers bigint, following bigint, created_at timestamp, updated_at timestamp>"
)

# One item of a listing page.
LISTING_ITEM_DDL = (
    "struct<url string, id bigint, number bigint, title string, "
    "user struct<login string, type string>, labels array<struct<name string>>, "
    "state string, comments bigint, created_at timestamp>"
)

# Landing tables: the columns each job reads.
ISSUE_DOCS_COLUMNS = ("doc_id", "repo_id", "file_name", "fetched_at", "status", "body")
COMMENT_DOCS_COLUMNS = ("doc_id", "repo_id", "comments_url", "page", "fetched_at", "status", "body")
USER_DOCS_COLUMNS = ("doc_id", "login", "file_name", "fetched_at", "status", "body")
LISTING_PAGES_COLUMNS = ("doc_id", "crawl_id", "repo_id", "page", "fetched_at", "status", "body")

# Declared schemas of the stored tables, so reads need no schema inference.
TABLE_DDL = {
    "issue_docs": "doc_id bigint, repo_id bigint, file_name string, fetched_at timestamp, status int, body string",
    "comment_docs": ("doc_id bigint, repo_id bigint, comments_url string, page int, fetched_at timestamp, "
                     "status int, body string"),
    "user_docs": "doc_id bigint, login string, file_name string, fetched_at timestamp, status int, body string",
    "listing_pages": ("doc_id bigint, crawl_id bigint, repo_id bigint, page int, fetched_at timestamp, "
                      "status int, body string"),
    "issue_refetches": "doc_id bigint, repo_id bigint, file_name string, fetched_at timestamp, status int, body string",
    "templated_issue_docs": "doc_id bigint, repo_id bigint, file_name string, fetched_at timestamp, status int, body string",
    "issue_templates": "template_id bigint, repo_id bigint, file_name string, changed_at timestamp, body string",
    "place_names": "place_id bigint, name string, region string, lat double, lon double, population bigint",
    "recorded_responses": "response_id bigint, url string, recorded_at timestamp, status int, body string",
    "repositories": ("repo_id bigint, owner string, name string, full_name string, api_url string, "
                     "default_branch string, archived boolean, created_at timestamp"),
    "gazetteer": "place string, lat double, lon double, region string",
    "issue_vectors": ("id bigint, repo_id bigint, number bigint, subject string, vector array<float>, "
                      "inserted_at timestamp"),
    "search_requests": ("query_id bigint, asked_at timestamp, query_text string, subject_filter string, k int, "
                        "vector array<float>"),
}
