"""Flat entity tables parsed from the landing snapshots: issues, comments, users."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackweave import schemas
from trackweave.constants import BOT_LOGINS, REACTION_KEYS
from trackweave.functions import json as J
from trackweave.functions.keys import number_from_html_url
from trackweave.functions.text import name_company, place_key
from trackweave.operators.landing import comment_page_snapshot, issue_snapshot, parsed_body, profile_snapshot

ISSUE_COLUMNS = (
    "repo_id", "number", "title", "issue_text", "issue_user_login", "author_association",
    "label_names", "issue_created_at", "issue_updated_at",
    *[f"issue_reactions_{s}" for _, s in REACTION_KEYS], "n_comments",
)

COMMENT_COLUMNS = (
    "repo_id", "comment_id", "number", "comment_text", "comment_user_login",
    "comment_created_at", "comment_updated_at",
    *[f"comment_reactions_{s}" for _, s in REACTION_KEYS],
)

USER_COLUMNS = ("user_login", "name", "email", "company", "name_company", "location",
                "location_lat", "location_lon", "followers")


def reaction_columns(obj: str, prefix: str) -> list[str]:
    """SQL of the nine reaction counters of struct column ``obj`` as ``<prefix>_<suffix>``.

    Wide projections are built as SQL text and sent with one ``selectExpr`` call.
    """
    return [f"{obj}.reactions.`{k}` AS {prefix}_{s}" for k, s in REACTION_KEYS]


def not_bot(login_col: str) -> F.Column:
    """Keep rows whose login is null or not exactly one of the listed bots."""
    c = F.col(login_col)
    return c.isNull() | ~c.isin(*BOT_LOGINS)


def non_pull_requests(snapshot: DataFrame) -> DataFrame:
    """Issue snapshot rows whose body object lacks the pull_request key (a null value counts as present)."""
    return snapshot.withColumn("v", parsed_body(snapshot)).where(~J.has_key(F.col("v"), "pull_request"))


def parse_issues(snapshot: DataFrame) -> DataFrame:
    """Flat issue rows (no model columns) from the issue snapshot, pull requests set aside."""
    kept = non_pull_requests(snapshot)
    s = kept.select("repo_id", "number", "v", J.get(F.col("v"), "$", schemas.ISSUE_DDL).alias("o"))
    return s.selectExpr(
        "repo_id", "number", "o.title AS title", "o.body AS issue_text", "o.user.login AS issue_user_login",
        "o.author_association AS author_association", f"{J.name_list_sql('v')} AS label_names",
        "o.created_at AS issue_created_at", "o.updated_at AS issue_updated_at",
        *reaction_columns("o", "issue_reactions"), "o.comments AS n_comments",
    )


def issue_table(snapshot: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """The issue table: flat issues plus ``llm_title_subject``.

    ``subjects`` has (repo_id, number, llm_title_subject), usually from
    :func:`trackweave.operators.enrich.summarize_titles`; without it the column is null.
    """
    return with_subjects(parse_issues(snapshot), subjects)


def with_subjects(issues: DataFrame, subjects: DataFrame | None) -> DataFrame:
    """Flat issues plus ``llm_title_subject`` from (repo_id, number, llm_title_subject) rows."""
    if subjects is None:
        return issues.withColumn("llm_title_subject", F.lit(None).cast("string"))
    return issues.join(subjects.select("repo_id", "number", "llm_title_subject"),
                       ["repo_id", "number"], "left")


def open_issues(snapshot: DataFrame) -> DataFrame:
    """Non-pull-request snapshot issues whose state is exactly 'open'."""
    kept = non_pull_requests(snapshot)
    v = F.col("v")
    return (kept.where(J.get(v, "$.state", "string") == "open")
            .select("repo_id", "number", J.get(v, "$.title", "string").alias("title"),
                    J.get(v, "$.updated_at", "timestamp").alias("issue_updated_at")))


def drop_pull_requests(snapshot: DataFrame) -> DataFrame:
    return non_pull_requests(snapshot).select("repo_id", "number", "doc_id")


def label_names(snapshot: DataFrame) -> DataFrame:
    """Per snapshot issue, the names of its label objects in order ([] when none)."""
    return snapshot.select("repo_id", "number", J.name_list(parsed_body(snapshot)).alias("label_names"))


def comment_rows(page_snapshot: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """All comment elements of the snapshot pages, with their page doc's order columns.

    ``keep`` names further columns of the snapshot to carry along.
    """
    pages = page_snapshot.withColumn("v", parsed_body(page_snapshot))
    rows = pages.select(*keep, "repo_id", "doc_id", "fetched_at",
                        F.posexplode(F.transform(J.as_array(F.col("v")), lambda e: J.get(e, "$", schemas.COMMENT_DDL))).alias("position", "o"))
    return (rows.where(F.col("o").isNotNull() & F.col("o.id").isNotNull())
            .select(*keep, "repo_id", "doc_id", "fetched_at", "position", "o"))


def comment_table(page_snapshot: DataFrame) -> DataFrame:
    """One row per comment id, from the page doc with the latest fetch (ties: larger doc_id).

    The shuffle is on comment_id, so a thread with very many pages spreads over all
    tasks like any other; no thread is capped.
    """
    rows = comment_rows(page_snapshot)
    flat = rows.selectExpr(
        "repo_id", "o.id AS comment_id", "o.html_url AS html_url", "o.body AS comment_text",
        "o.user.login AS comment_user_login", "o.created_at AS comment_created_at",
        "o.updated_at AS comment_updated_at", *reaction_columns("o", "comment_reactions"),
        "fetched_at", "doc_id", "position",
    ).withColumn("number", number_from_html_url("html_url"))
    payload = [c for c in COMMENT_COLUMNS if c != "comment_id"]
    order = F.struct("fetched_at", "doc_id", "position")
    win = flat.groupBy("comment_id").agg(F.max_by(F.struct(*payload), order).alias("w"))
    return win.selectExpr(*[f"w.{c} AS {c}" if c != "comment_id" else c for c in COMMENT_COLUMNS])


def geocode(users: DataFrame, gazetteer: DataFrame, location_col: str = "location") -> DataFrame:
    """Left-join gazetteer coordinates on the normalised location text.

    The gazetteer is a lookup of bounded size; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    g = gazetteer.select(F.col("place").alias("_place"), F.col("lat").alias("_lat"),
                         F.col("lon").alias("_lon"), F.col("region").alias("_region"))
    keyed = users.withColumn("_key", place_key(location_col))
    return keyed.join(g, keyed["_key"] == g["_place"], "left").drop("_key")


def user_table(profile_snapshot: DataFrame, gazetteer: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per profile: display name and coordinates from the gazetteer.

    ``keep`` names columns of the snapshot to carry along.
    """
    p = profile_snapshot.select(*keep, J.get(parsed_body(profile_snapshot), "$", schemas.PROFILE_DDL).alias("o"))
    flat = p.select(
        *keep, F.col("o.login").alias("user_login"), F.col("o.name").alias("name"),
        F.col("o.email").alias("email"), F.col("o.company").alias("company"),
        name_company(F.col("o.name"), F.col("o.company")).alias("name_company"),
        F.col("o.location").alias("location"), F.col("o.followers").alias("followers"),
    )
    geo = geocode(flat, gazetteer)
    return geo.select(*keep, "user_login", "name", "email", "company", "name_company", "location",
                      F.col("_lat").alias("location_lat"), F.col("_lon").alias("location_lon"),
                      "followers")


def geocode_locations(profile_snapshot: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Each distinct non-null profile location with its gazetteer match (or nulls)."""
    locs = (profile_snapshot.select(J.get(parsed_body(profile_snapshot), "$.location", "string").alias("location"))
            .where(F.col("location").isNotNull()).distinct())
    geo = geocode(locs, gazetteer)
    return geo.select("location", F.col("_place").alias("place"), F.col("_lat").alias("lat"),
                      F.col("_lon").alias("lon"), F.col("_region").alias("region"))


def name_company_table(profile_snapshot: DataFrame) -> DataFrame:
    o = J.get(parsed_body(profile_snapshot), "$", "struct<name string, company string>")
    p = profile_snapshot.select(F.col("login").alias("user_login"), o.alias("o"))
    return p.select("user_login", F.col("o.name").alias("name"), F.col("o.company").alias("company"),
                    name_company(F.col("o.name"), F.col("o.company")).alias("name_company"))


def issue_posters(issues: DataFrame) -> DataFrame:
    """Distinct non-null issue authors, bots included."""
    return (issues.select(F.col("issue_user_login").alias("user_login"))
            .where(F.col("user_login").isNotNull()).distinct())


def comment_commenters(comments: DataFrame) -> DataFrame:
    """Distinct non-null commenters, bots included."""
    return (comments.select(F.col("comment_user_login").alias("user_login"))
            .where(F.col("user_login").isNotNull()).distinct())


def drop_bots(comments: DataFrame) -> DataFrame:
    return comments.where(not_bot("comment_user_login")).select("comment_id", "comment_user_login")


def entities(issue_docs: DataFrame, comment_docs: DataFrame, user_docs: DataFrame, gazetteer: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Flat issues, comments and users from landed docs."""
    return (parse_issues(issue_snapshot(issue_docs, content="v")), comment_table(comment_page_snapshot(comment_docs, parsed=True)),
            user_table(profile_snapshot(user_docs, parsed=True), gazetteer))
