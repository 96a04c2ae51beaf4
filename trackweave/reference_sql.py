"""Reference SQL of some jobs, written for DuckDB over the same Parquet tables.

Each ``<name>.sql`` file beside the operators states what the job of that name
returns, independently of the Spark code; the tests run both and compare.
"""

from __future__ import annotations

import re
from importlib import resources

NAMES = (
    "bot_activity",
    "cast_issue_key",
    "comment_activity_by_month",
    "comment_commenters",
    "comment_count_mismatch",
    "comment_reactions_per_issue",
    "comment_table",
    "commenters_per_issue",
    "comments_dropped_from_wide",
    "crawl_listing_pages",
    "crawl_rejects",
    "crawl_resume_points",
    "crawl_tracker",
    "distinct_label_sets",
    "docs_file_manifest",
    "drop_bots",
    "drop_pull_requests",
    "edited_comments",
    "explode_comment_pages",
    "first_response_times",
    "flatten_issue_json",
    "geocode_locations",
    "issue_commenter_reactions",
    "issue_label_history",
    "issue_ordinals",
    "issue_participants",
    "issue_posters",
    "issue_presence_check",
    "issue_stats",
    "issue_summary",
    "issue_text_sizes",
    "issue_with_comments",
    "issues_awaiting_maintainer",
    "issues_csv_export",
    "issues_to_fetch",
    "issues_without_comments",
    "label_activity",
    "label_names",
    "land_comment_docs",
    "land_issue_docs",
    "land_user_docs",
    "landing_counts",
    "name_company",
    "nth_issue",
    "number_from_comments_url",
    "number_from_file_name",
    "number_from_html_url",
    "open_issues",
    "ordered_by_file",
    "padded_file_names",
    "parse_issue_docs",
    "quarantine_error_docs",
    "repo_issue_overview",
    "request_urls",
    "stale_landed_issues",
    "stale_profiles",
    "stream_comment_reactions",
    "stream_new_commenters",
    "text_and_vector_size",
    "thread_pagination",
    "thread_refetch_plan",
    "threads_to_fetch",
    "title_prompts",
    "top_commenters",
    "union_issue_batches",
    "unique_commenter_names",
    "unloaded_issue_files",
    "user_table",
    "users_by_place",
    "users_to_fetch",
    "vector_build_entities",
    "vector_delete",
    "vector_insert",
    "vector_insert_rejects",
    "vector_query",
    "vector_search",
    "vector_search_filtered",
)


def load(name: str) -> str:
    """Text of the reference SQL file ``<name>.sql``; ``{{other}}`` in it stands for the text of another one."""
    text = resources.files("trackweave.operators").joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: f"\n{load(other[1])}\n", text)


# Jobs whose result equals another job's over the whole input.
SAME_AS = {
    "full_refresh_run": "issue_summary",
    "incremental_issue_summary": "issue_summary",
    "stream_issue_snapshot": "land_issue_docs",
    "stream_quarantine": "quarantine_error_docs",
}


def all_sql() -> dict[str, str]:
    out = {n: load(n) for n in NAMES}
    out.update({n: load(m) for n, m in SAME_AS.items()})
    return out
